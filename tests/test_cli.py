import pytest

from tierhouse.cli import main


@pytest.fixture
def tierhouse(spark, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    return run_cli


def test_list_shows_queries_with_descriptions(tierhouse):
    output = tierhouse("list")
    assert (
        "card-risk" in output
        and "retail_customer_ltv" in output
        and "None" not in output
    )


def test_job_output_tables_can_be_inspected_and_queried(tierhouse, lake, small_data):
    tierhouse("run", "product-capture", "--data", small_data, "--lake", lake.root)
    tierhouse(
        "compact", "silver_products", "--lake", lake.root, "--cluster-by", "category"
    )
    assert (
        tierhouse("versions", "silver_products", "--lake", lake.root).split()[-1]
        == "compact"
    )
    row_count = lake.read("silver_products").count()
    assert f" {row_count}|" in tierhouse(
        "sql", "SELECT count(*) FROM silver_products", "--lake", lake.root
    )
    profile = tierhouse(
        "profile", lake.path("silver_products"), "--keys", "category", "--plan"
    )
    assert all(
        part in profile
        for part in ("decimal(10,2)", "max_rows", "key_rank", "Scan parquet")
    )


def test_streaming_job_fails_on_missing_source(tierhouse, lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="card_auths"):
        tierhouse("run", "card-risk", "--data", str(tmp_path), "--lake", lake.root)


def test_query_output_can_be_written_and_compared(tierhouse, lake, small_data):
    tierhouse(
        "query", "repeatable_sample", "--data", small_data, "--out", lake.path("sample")
    )
    report = tierhouse(
        "compare",
        lake.path("sample"),
        f"{small_data}/orders.parquet",
        "--keys",
        "o_orderkey",
    )
    (left_row,) = [line for line in report.splitlines() if line.startswith("|left")]
    assert left_row.replace(" ", "").endswith("|6||0|0|")


def test_generate_writes_requested_number_of_payments(tierhouse, lake):
    tierhouse("generate", "25", "--lake", lake.root)
    assert lake.read("bronze_synthetic_payments").count() == 25


def test_time_reports_mean_query_runtime(tierhouse, small_data):
    assert "mean" in tierhouse(
        "time", "repeatable_sample", "--data", small_data, "--runs", "2"
    )
