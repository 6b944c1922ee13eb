from sentistream.operators.metrics import classification_metrics, cluster_agreement, confusion_counts, label_counts


def _preds(spark, labels, preds):
    return spark.createDataFrame([(1, 0, i, a, b) for i, (a, b) in enumerate(zip(labels, preds))],
                                 "run_id long, batch_id long, row_id long, label int, prediction int")


def test_metrics_label_zero_positive(spark):
    p = _preds(spark, [0, 0, 0, 0, 4, 4, 4, 4, 4, 4], [0, 0, 0, 4, 0, 0, 4, 4, 4, 4])
    m = classification_metrics(p, ["run_id", "batch_id"]).first()
    assert (m.n_rows, round(m.accuracy, 9), round(m.precision, 9), round(m.recall, 9)) == (10, 0.7, 0.6, 0.75)
    cells = {(r.label, r.prediction): r.n_rows for r in confusion_counts(p, ["run_id", "batch_id"]).collect()}
    assert cells == {(0, 0): 3, (0, 4): 1, (4, 0): 2, (4, 4): 4}


def test_undefined_precision_is_zero_and_zero_cells_kept(spark):
    p = _preds(spark, [0, 0, 0, 0, 4, 4, 4, 4, 4, 4], [4] * 10)
    m = classification_metrics(p, ["run_id", "batch_id"]).first()
    assert (round(m.accuracy, 9), m.precision, m.recall) == (0.6, 0.0, 0.0)
    cells = {(r.label, r.prediction): r.n_rows for r in confusion_counts(p, ["run_id", "batch_id"]).collect()}
    assert cells == {(0, 0): 0, (0, 4): 4, (4, 0): 0, (4, 4): 6}


def test_cluster_alignment(spark):
    df = spark.createDataFrame([(1, 0, i, a, b) for i, (a, b) in enumerate(zip([0, 0, 1, 1], [1, 1, 0, 1]))],
                               "run_id long, batch_id long, row_id long, cluster_label int, cluster int")
    m = cluster_agreement(df, ["run_id", "batch_id"]).first()
    assert (m.accuracy_raw, m.accuracy_aligned) == (0.25, 0.75)


def test_label_counts_keep_zero(spark):
    df = spark.createDataFrame([(1, 0, 0), (1, 0, 0)], "run_id long, batch_id long, label int")
    got = {(r.label, r.n_rows) for r in label_counts(df, ["run_id", "batch_id"]).collect()}
    assert got == {(0, 2), (4, 0)}
