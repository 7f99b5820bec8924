"""Tests that operators clean up intermediate state and keep only their result."""

from pathlib import Path

import pytest

from faultline.llm.workspace import (
    STEP_SPARK_CONF,
    store,
    stored_for_now,
    stored_result,
)
from tests.support import assert_rows


def get_table_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_intermediate_tables_are_deleted_and_result_is_kept_in_checkpoint_dir(spark):
    intermediate_dfs = []

    @stored_result
    def double_ids(df):
        intermediate_dfs.append(store(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    result_df = double_ids(spark.range(2))
    assert_rows(result_df, [(0,), (2,)])
    assert get_table_dir(result_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not get_table_dir(intermediate_dfs[0]).exists()


def test_temporary_table_is_deleted_on_exit_and_derived_table_is_kept(spark):
    with stored_for_now(spark.range(2)) as temp_df:
        temp_dir = get_table_dir(temp_df)
        result_df = store(temp_df.selectExpr("2 * id AS id"))
    assert not temp_dir.exists()
    assert_rows(result_df, [(0,), (2,)])


def test_session_conf_is_restored_after_failed_step(spark):
    original_conf = {name: spark.conf.get(name) for name in STEP_SPARK_CONF}
    with pytest.raises(Exception, match="on purpose"):
        store(spark.range(1).selectExpr("int(raise_error('on purpose')) AS id"))
    assert original_conf != STEP_SPARK_CONF and original_conf == {
        name: spark.conf.get(name) for name in STEP_SPARK_CONF
    }
