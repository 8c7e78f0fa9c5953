from pyspark.sql.functions import col, when

from flowgauge.learners.classifiers import MajorityBaseline, fit_all


def test_fits_baselines_for_all_samples_in_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(range(10), 2).map(
        lambda i: rows_scanned.add(1) or (i, int(i < 4))
    )
    records_df = spark.createDataFrame(rdd, "record_id BIGINT, label INT")
    sample_filters = [col("record_id") < size for size in (0, 3, 7, 8, 10)] + [
        when(col("record_id") < 5, True)
    ]
    assert [
        model.answer
        for (model,) in fit_all(records_df, sample_filters, [MajorityBaseline()])
    ] == [0, 1, 1, 0, 0, 1]
    assert rows_scanned.value == 10
