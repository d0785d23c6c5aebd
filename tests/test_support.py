import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage.support import filesystem, joins
from patronage.support.overlap import run_concurrently
from patronage.support.scratch import (
    checkpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from patronage.support.small import collect_small
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Fact and lookup tables, where a third of the facts are identical hot-key rows and a sixth have a null key."""
    join_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END"
    )
    facts_df = spark.range(0, 36_000, 1, 8).select(join_key.alias("key"))
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("5", 3), ("unused", 4)], "key string, value int"
    )
    return facts_df, lookup_df


@pytest.mark.parametrize("join", [joins.lookup, joins.salted_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_plain_null_safe_join(skewed, join, how):
    facts_df, lookup_df = skewed
    expected = facts_df.join(
        lookup_df, facts_df.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    actual = join(facts_df, lookup_df, ["key"], how)
    assert actual.columns == expected.columns
    assert_same_rows(
        actual.groupBy(*actual.columns).count(),
        expected.groupBy(*expected.columns).count(),
    )


def test_salting_spreads_hot_key_across_partitions(skewed, as_if_huge):
    joined_df = joins.lookup(*skewed, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_key["hot"] > 1 and partitions_per_key[None] > 1


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3))
    assert all(checkpoint_dir in file for file in df.inputFiles())
    assert materialize(df) is df
    assert (
        checkpoint(df).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(unscoped_df.filter("id > 0"))
        assert scoped_df.count() == 2
    assert not filesystem.exists(spark, scoped_df.inputFiles()[0])
    assert unscoped_df.count() == materialize(spark.range(3)).count() == 3


def test_run_concurrently_preserves_result_order_and_propagates_scope_and_errors(spark):
    with scratch_scope(spark):
        df, number = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: 7
        )
    assert number == 7 and not filesystem.exists(spark, df.inputFiles()[0])
    with pytest.raises(ZeroDivisionError):
        list(run_concurrently(spark, lambda: 1, lambda: 1 / 0))


def test_unscoped_tables_are_cleaned_up_on_process_exit(tmp_path, request):
    (tmp_path / "someone else's").touch()
    script = f"""
from patronage.session import local_session
from patronage.support.scratch import materialize
spark = local_session(1, "1g", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
materialize(spark.range(3))
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=request.config.rootpath,
        check=True,
        timeout=300,
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]


def test_checkpoint_dir_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_small(spark.range(4), "rules", max_rows=3)
