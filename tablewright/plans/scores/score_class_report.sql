WITH used AS (
    SELECT * FROM score_log WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
    SELECT DISTINCT run_date, candidate, unnest([label, prediction]) AS class_label FROM used
)
SELECT run_date, candidate, class_label,
       count_if(label = class_label)::BIGINT AS support,
       count_if(prediction = class_label)::BIGINT AS n_predicted,
       count_if(label = class_label AND prediction = class_label)::BIGINT AS n_correct,
       if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
       if(support = 0, 0, n_correct / support) AS class_recall,
       2 * n_correct / (support + n_predicted) AS f1
FROM classes JOIN used USING (run_date, candidate)
GROUP BY run_date, candidate, class_label
