"""Test that every network integrity check is distributed across tasks."""

import uuid

from roadloom.operators.integrity import check_network

N_EDGES = 60_000


def max_task_shuffle_records(spark, job_group):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), 1000)
        for stage in stages
    ]
    task_metrics = [
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    ]
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )


def test_check_network_does_not_shuffle_full_table_to_one_task(spark, no_broadcasts):
    vertices_df = spark.range(N_EDGES + 2).selectExpr(
        "id AS vertex_id", "double(id) AS x", "0D AS y"
    )
    geometry_expr = "array(struct(double(id) AS x, 0D AS y), struct(id + 1D AS x, 0D AS y)) AS geometry"
    endpoint_exprs = "id AS source_vertex_id", "id + 1 AS target_vertex_id"
    edges_df = spark.range(N_EDGES).selectExpr(
        "greatest(id, 2) AS edge_id",
        "id AS osm_id",
        *endpoint_exprs,
        geometry_expr,
        "1D AS cost",
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    job_group = uuid.uuid4().hex
    spark.conf.set(conf_key, "1k")
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        violations = dict(
            check_network(vertices_df, edges_df).filter("violations > 0").collect()
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset(conf_key)
    assert violations == {"duplicate_edge_id": 2, "unused_vertex": 1}
    assert max_task_shuffle_records(spark, job_group) < 0.8 * N_EDGES
