from tabmill.plans.scores import jobs, sql
from tests.support import assert_tables_equal, run_sql


def test_evaluate_log_writes_all_five_reports(spark, small_dir, tmp_path):
    best_models_df = jobs.evaluate_log(
        spark, f"{small_dir}/scored_cases.parquet", str(tmp_path)
    )
    assert_tables_equal(best_models_df, run_sql(sql.BEST_MODELS, small_dir))
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 5
