"""Tests that the CLI writes a job's output and never overwrites an existing folder."""

import pytest
from pyspark.errors import AnalysisException

from courtledger.llm.__main__ import main


def test_writes_job_output_and_refuses_to_overwrite(spark, sample_archive, tmp_path):
    argv = ["chat_examples", sample_archive, f"{tmp_path}/out"]
    main(argv)
    conv_ids_df = spark.read.parquet(f"{sample_archive}/conversations.parquet").select(
        "conv_id"
    )
    output_df = spark.read.parquet(f"{tmp_path}/out").filter(
        "valid AND startswith(text, '<s>')"
    )
    assert output_df.count() == conv_ids_df.distinct().count()
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
