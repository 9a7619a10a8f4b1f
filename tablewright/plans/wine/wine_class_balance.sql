SELECT quality, count(*) AS n, nullif(count(quality), 0) / sum(count(quality)) OVER () AS share
FROM wine_samples
GROUP BY quality
