"""Run every plan on typical, edge-case and empty input, comparing with its reference SQL where available."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.odd_data import write_dataset
from tests.support import assert_matches_sql, plan_of
from watchtide.plans import predictions, reports, streams, videos
from watchtide.plans.catalog import all_plans


def get_reference_sql(plan) -> str | None:
    sql_module = f"{plan.__module__}_sql"
    return (
        getattr(import_module(sql_module), plan.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


SQL_BY_PLAN = {plan: get_reference_sql(plan) for plan in all_plans().values()}
ORDERED_PLANS = {
    plan for plan in SQL_BY_PLAN if plan.__module__ == reports.__name__
} - {reports.dashboard_refresh}
ORDERED_PLANS |= {streams.publish_ingest_report, videos.confident_like_rate_ranking}
NULLABLE_COLUMNS = (
    "wire_timestamp",
    "strongest_signal",
    "measure",
    "estimate",
    "events_per_user",
)


def assert_scalable(df: DataFrame) -> None:
    assert not re.findall("Cartesian|NestedLoop|EvalPython", plan_of(df))


@pytest.fixture(scope="module")
def guarded_writes():
    """Check the query plan of every Parquet write too, since many results are read back from a table."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def datasets(odd_dir, tmp_path_factory) -> dict[str, str]:
    return {"odd": odd_dir, "empty": write_dataset(tmp_path_factory.mktemp("empty"))}


@pytest.fixture(scope="module")
def checks(request, spark, datasets, guarded_writes):
    """Run the selected cases concurrently, since a single plan leaves most cores idle on such small datasets."""

    def check_plan(plan, dataset: str) -> None:
        result = plan(spark, datasets[dataset])
        assert_scalable(result)
        if sql := SQL_BY_PLAN[plan]:
            assert_matches_sql(
                result, sql, datasets[dataset], ordered=plan in ORDERED_PLANS
            )
        elif dataset == "odd":
            rows = result.drop(*NULLABLE_COLUMNS).collect()
            assert rows
            assert all(
                math.isfinite(v) if isinstance(v, float) else v is not None
                for row in rows
                for v in row
            )
        else:
            assert len(result.collect()) == (
                672 if plan is predictions.forecast_hourly_events else 0
            )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(check_plan, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["odd", "empty"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan(request, checks, plan, dataset):
    checks[request.node.name].result()
