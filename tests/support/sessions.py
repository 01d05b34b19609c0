"""Helpers for temporarily overriding Spark session config and inspecting executed plans."""

from contextlib import contextmanager


@contextmanager
def configured(spark, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def plan_of(df) -> str:
    """Return the physical plan, including AQE changes if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stages(df) -> list:
    """Collect `df` and return the shuffle stages of its executed plan."""

    def find_stages(node) -> list:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return find_stages(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            node_stages = [node] if node_type == "ShuffleQueryStageExec" else []
            return node_stages + find_stages(node.plan())
        children = node.children()
        return [
            stage
            for i in range(children.size())
            for stage in find_stages(children.apply(i))
        ]

    df.collect()
    return find_stages(df._jdf.queryExecution().executedPlan())


def sum_shuffle_metric(df, metric: str = "shuffleRecordsWritten") -> int:
    """Collect `df` and sum a metric (records written by default) across its shuffle stages."""
    return sum(
        stage.shuffle().metrics().apply(metric).value()
        for stage in get_shuffle_stages(df)
    )
