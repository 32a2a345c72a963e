"""The two ways of deriving fact rows from a data folder agree."""

from ledgerflow.plans import jobs
from ledgerflow.plans.inputs import feed_clock, load_fact, load_row_fact, read_feed


def test_row_fact_is_the_fact_without_window_risk_and_lineage_columns(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = load_row_fact(spark, data_dir)
    fact, clock = load_fact(spark, data_dir)
    missing = {"daily_transaction_count", "daily_cumulative_amount", "is_high_risk", "etl_processed_timestamp",
               "etl_job_id"}
    assert rows.columns == [c for c in fact.columns if c not in missing]
    projected = fact.select(*rows.columns)
    assert rows.exceptAll(projected).count() == 0 and projected.exceptAll(rows).count() == 0
    assert clock == feed_clock(read_feed(spark, data_dir))


def test_risk_fact_flags_the_same_rows(spark, data_root):
    from ledgerflow.plans.inputs import load_risk_fact

    data_dir = f"{data_root}/odd"
    cols = ["transaction_id", "customer_id", "transaction_date", "daily_transaction_count", "is_high_risk"]
    risk = load_risk_fact(spark, data_dir).select(*cols)
    fact = load_fact(spark, data_dir)[0].select(*cols)
    assert risk.exceptAll(fact).count() == 0 and fact.exceptAll(risk).count() == 0


def test_cleaning_stats_count_the_clean_rows(spark, data_root):
    """Also where one landing file holds valid and invalid copies of a transaction."""
    data_dir = f"{data_root}/odd"
    stats = jobs.cleaning_stats_job(spark, data_dir).first()
    assert stats.records_after_cleaning == jobs.clean_transactions_job(spark, data_dir).count()


def test_copies_are_compared_only_where_an_id_repeats(spark, data_root):
    """The rows kept are those of the whole comparison, and rows whose id occurs once are not compared."""
    from ledgerflow.operators.cleaning import dedupe_transactions
    from ledgerflow.plans.inputs import one_copy_each, repeated_ids

    raw = read_feed(spark, f"{data_root}/odd")
    for repeated in (repeated_ids(raw), repeated_ids(raw, most=0)):
        found, whole = one_copy_each(raw, repeated), dedupe_transactions(raw)
        assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
    ids = raw.groupBy("transaction_id").count()
    assert repeated_ids(raw).count() == ids.where("count > 1").count() < ids.count()


def test_a_larger_feed_is_cut_into_more_ranges(spark, data_root, monkeypatch):
    """So a task sorts no more rows of it, whatever the session's shuffle partitions are."""
    from ledgerflow import session

    data_dir = f"{data_root}/sf0.001"
    rows = read_feed(spark, data_dir).count()
    few = load_fact(spark, data_dir)[0]
    monkeypatch.setattr(session, "TASK_ROWS", rows // 40)
    many = load_fact(spark, data_dir)[0]
    assert len(few.inputFiles()) <= session.shuffle_partitions(spark) == 8 < 30 < len(many.inputFiles())
    assert many.exceptAll(few).count() == 0 and few.exceptAll(many).count() == 0
