from __future__ import annotations

from tablewright.llm.__main__ import main
from tablewright.llm.token_counts import TokenLedger
from tablewright.llm.tokenizing import vocabulary_file
from tests.support import assert_rows


def test_encode_write_and_count_jobs_report_consistent_totals(spark, tiny, tmp_path):
    def run_job(job, *options):
        path_args = [
            "--input",
            f"{tiny}/documents.parquet",
            "--output",
            str(tmp_path / job),
        ]
        main([job, *path_args, "--vocabulary", str(vocabulary_path), *options])
        return str(tmp_path / job)

    vocabulary_path = vocabulary_file("byte_bpe_50k.tiktoken")
    n_docs, n_tokens = (
        spark.read.parquet(run_job("encode"))
        .selectExpr("count(*)", "sum(n_tokens)")
        .first()
    )
    manifest_df = spark.read.parquet(
        f"{run_job('write-tokens', '--end-id', '50256')}/manifest"
    )
    assert_rows(manifest_df.selectExpr("sum(n_tokens)"), [(n_tokens + n_docs,)])
    for _ in range(2):
        ledger = TokenLedger(spark, run_job("count-tokens", "--batch", "first"))
    assert_rows(ledger.rollup().select("n_docs", "n_tokens"), [(n_docs, n_tokens)])
