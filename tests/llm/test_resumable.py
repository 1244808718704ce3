import pytest
from pyspark.sql.functions import assert_true, col

from tripmart.llm.resumable import ResumableOutput


@pytest.fixture
def source(spark, tmp_path) -> str:
    spark.range(3).write.parquet(str(tmp_path / "source"))
    return str(tmp_path / "source")


def test_recomputes_failed_table_and_reuses_completed_table(spark, source, tmp_path):
    def count_output_rows(compute) -> int:
        return (
            ResumableOutput(spark, tmp_path / "out", [source])
            .table("rows", compute)
            .count()
        )

    with pytest.raises(Exception, match="interrupted"):
        count_output_rows(
            lambda: spark.range(9).filter(
                assert_true(col("id") < 8, "interrupted").isNull()
            )
        )
    assert count_output_rows(lambda: spark.range(5)) == 5
    assert count_output_rows(lambda: spark.range(7)) == 5


def test_rejects_changed_inputs_and_unmanaged_output_directories(
    spark, source, tmp_path
):
    ResumableOutput(spark, tmp_path / "out", [source])
    spark.range(1).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="other input"):
        ResumableOutput(spark, tmp_path / "out", [source])
    with pytest.raises(FileExistsError):
        ResumableOutput(spark, tmp_path, [source])
