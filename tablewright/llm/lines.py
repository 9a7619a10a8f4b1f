"""Line-level deduplication across documents, using only built-in Spark functions.

Line statistics are stored as LSM-style leveled runs, each sorted and bucketed by line hash. A new
batch is aggregated by hash and sort-merge anti-joined against the runs to discard entries that
cannot affect the result; the rest is written as a level 0 run. When a level is full, its runs are
compacted into one run on the next level. Each entry is therefore rewritten once per level, and a
batch is joined to the stored runs bucket by bucket without shuffling them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.columns import row_key
from tablewright.runtime import configured
from tablewright.sources.commits import Commit, CommitLog
from tablewright.sources.steps import keep, steps
from tablewright.sources.storage import temporary_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_BYTES = 16

_ENTRY_SCHEMA = "hash BINARY, docs LONG, keeper LONG"

# Lets a sort-merge join reuse the sort order a run was written with.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds that determine which duplicate lines are removed.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line with
    at least ``min_chars`` code points that appears in at least ``min_docs`` documents is removed
    from all of them except the one with the largest id.
    """

    min_chars: int = 20
    min_docs: int = 3


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_hashes(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``place`` and ``hash`` for lines that meet ``min_chars``."""
    lines_df = (
        docs.filter("doc_id IS NOT NULL")
        .select(
            F.col("doc_id").cast("long"), row_key()["variant"].alias("variant"), "text"
        )
        .select(
            "doc_id",
            "variant",
            F.posexplode_outer(_split_lines()).alias("place", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= rule.min_chars)
    )
    # Both branches lowercase only A-Z; the first is much faster but correct only for ASCII.
    normalized = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()))
    digest = F.substring(F.unhex(F.sha2(normalized, 256)), 1, HASH_BYTES)
    return lines_df.select("doc_id", "variant", "place", digest.alias("hash"))


def _remove_lines(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Rebuild each text without the line positions (``places``) listed in ``dropped_df``."""
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    # Force a sort-merge join: the arrays compress so well that Spark would auto-broadcast them.
    joined_df = (
        keyed_df.join(dropped_df.hint("merge"), "key", "left")
        .select("row", "row.text", "places")
        .select("row", "places", _split_lines().alias("lines"))
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), places), at -> lines[at])"
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.expr(rf"if(places IS NULL, row.text, concat_ws('\n', {retained_sql}))"),
        )
        .withField("n_lines", F.expr("bigint(size(lines))"))
        .withField("n_dropped", F.expr("bigint(coalesce(array_size(places), 0))"))
    )
    return joined_df.select(cleaned_row.alias("row")).select("row.*")


class LineHashStore:
    """Persistent line hash index for incremental deduplication. Supports one writer at a time.

    Each entry holds a hash's document count (``docs``) and largest document id (``keeper``) over
    the batches it covers. A level is compacted once it has ``fanout`` runs. ``buckets`` is fixed by
    the first batch and defaults to the session's number of shuffle partitions; choose it for the
    final size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineDedupRule = LineDedupRule(),
        *,
        fanout: int = 4,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("a level holds at least two runs")
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._rule, self._fanout = rule, fanout
        state = self._log.latest().state
        if state.get("rule", asdict(rule)) != asdict(rule):
            raise ValueError(f"{path} was built with the rule {state['rule']}")
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = state.get("buckets") or buckets or shuffle_partitions

    def levels(self) -> list[list[str]]:
        """Return the directories of the active runs, grouped by level."""
        return self._log.latest().state.get("levels", [[]])

    def add(self, batch_id: str, docs: DataFrame) -> bool:
        """Index a batch of new documents; skip it and return False if it is already committed.

        All rows with the same document id must be in the same batch.
        """
        return self.add_hashes(batch_id, line_hashes(docs, self._rule))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from previously added documents, based on all batches so far."""
        return _remove_lines(docs, self.dropped_lines(line_hashes(docs, self._rule)))

    def unsettled(self, entries_df: DataFrame) -> DataFrame:
        """Drop entries for which a run already meets ``min_docs`` with an equal or larger id."""
        for run_df in map(self._read, self._runs()):
            common_df = run_df.filter(F.col("docs") >= self._rule.min_docs).toDF(
                "seen", "_", "latest"
            )
            join_condition = F.expr("hash = seen AND keeper <= latest")
            entries_df = entries_df.join(
                common_df.hint("merge"), join_condition, "left_anti"
            )
        return entries_df

    def add_hashes(self, batch_id: str, hashes_df: DataFrame) -> bool:
        """Index a batch like ``add``, using precomputed ``line_hashes`` output."""
        is_new = not self._log.holds(batch_id)
        if is_new:
            base_commit, (level_zero, *higher_levels) = (
                self._log.latest(),
                self.levels(),
            )
            docs_by_hash = hashes_df.select("hash", "doc_id").distinct().groupBy("hash")
            entries_df = docs_by_hash.agg(
                F.count("*").alias("docs"), F.max("doc_id").alias("keeper")
            )
            self._commit(
                base_commit,
                [
                    [*level_zero, self._write(self.unsettled(entries_df))],
                    *higher_levels,
                ],
                batch_id,
            )
        self._compact()
        return is_new

    def _compact(self) -> None:
        base_commit = self._log.latest()
        levels = self.levels()
        level = 0
        while level < len(levels):
            if len(levels[level]) >= self._fanout:
                merged_run = self._write(self._merged(levels[level]))
                if level + 1 == len(levels):
                    levels.append([])
                levels[level], levels[level + 1] = [], [*levels[level + 1], merged_run]
                base_commit = self._commit(base_commit, levels)
            level += 1

    def _commit(
        self, base_commit: Commit, levels: list[list[str]], batch_id: str | None = None
    ) -> Commit:
        state = {"rule": asdict(self._rule), "buckets": self._buckets, "levels": levels}
        return self._log.commit(base_commit, state, batch_id)

    def dropped_lines(self, hashes_df: DataFrame) -> DataFrame:
        """Return the line positions (``places``) to drop per row ``key``, given ``line_hashes``."""
        if not (runs := self._runs()):
            raise ValueError("no batch has been added yet")
        with steps(self._spark) as store:
            # Unlike a bucketed run, an unbucketed table lets the join split skewed partitions.
            common_df = store(
                self._merged(runs).filter(F.col("docs") >= self._rule.min_docs)
            )
            duplicates_df = hashes_df.join(common_df.hint("merge"), "hash").filter(
                "doc_id != keeper"
            )
            positions_df = duplicates_df.groupBy("doc_id", "variant").agg(
                F.collect_set("place").alias("places")
            )
            return keep(
                positions_df.selectExpr(
                    "struct(doc_id AS id, variant) AS key", "places"
                )
            )

    def _runs(self) -> list[str]:
        return [run for level in self.levels() for run in level]

    def _merged(self, runs: Sequence[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 aggregates a union of bucketed tables incorrectly.
        entries_df = self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            *map(self._log.location, runs)
        )
        aggregations = [F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")]
        return (
            entries_df.groupBy("hash").agg(*aggregations)
            if len(runs) > 1
            else entries_df
        )

    @contextmanager
    def _table(self, run: str) -> Iterator[str]:
        """Temporarily register a run in the catalog, since Spark only buckets tables."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet
            CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION :folder""",
            {"folder": self._log.location(run)},
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run: str) -> DataFrame:
        with self._table(run) as table_name:
            return self._spark.table(table_name)

    def _write(self, entries_df: DataFrame) -> str:
        run = self._log.new_folder()
        with self._table(run) as table_name, configured(
            self._spark, _BUCKET_ORDERING_CONF
        ):
            entries_df.repartition(self._buckets, "hash").write.insertInto(table_name)
        return run


def drop_common_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 2
) -> DataFrame:
    """Remove duplicate lines from ``text`` using ``rule``, adding ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds and the remaining lines are rejoined with line feeds. The input
    is loaded into a temporary ``LineHashStore`` in ``batches`` id ranges, which does not affect the
    result. The largest ids are loaded first, so a line that is common in one range needs no entries
    in later ones.

    A NULL or empty text counts as one empty line and is unchanged; a text with all lines removed
    becomes empty. A line is counted once per document, and rows with the same id are one document.
    Rows with a NULL id are neither counted nor changed. Other columns pass through, but existing
    ``n_lines`` and ``n_dropped`` columns are overwritten. Empty input produces empty output.
    """
    spark = docs.sparkSession
    with steps(spark) as store, temporary_folder(spark, "lines") as temp_dir:
        hash_store = LineHashStore(spark, temp_dir, rule, fanout=max(batches, 2))
        hashes_df = store(line_hashes(docs, rule))
        percentiles = F.lit([i / batches for i in range(batches)])
        [(lower_bounds,)] = hashes_df.agg(
            F.percentile_approx("doc_id", percentiles)
        ).collect()
        bounds = [None, *sorted(set((lower_bounds or [])[1:]), reverse=True), None]
        for upper_bound, lower_bound in pairwise(bounds):
            batch_df = (
                hashes_df
                if upper_bound is None
                else hashes_df.filter(F.col("doc_id") < upper_bound)
            )
            batch_df = (
                batch_df
                if lower_bound is None
                else batch_df.filter(F.col("doc_id") >= lower_bound)
            )
            hash_store.add_hashes(f"ids from {lower_bound}", batch_df)
        return _remove_lines(docs, hash_store.dropped_lines(hashes_df))
