from ratesmith.llm.cli import main
from tests.llm.support import read_rows


def test_writes_output_table_named_after_job(spark, small_dir, tmp_path):
    main(argv=["html_extraction", "--input", small_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "html_extraction")).count() == len(
        read_rows(small_dir, "pages")
    )
