"""Conversion scores on visitors that the model never saw."""

from pyspark.sql import functions as F

from clickledger.plans.conversion_scores import score_sessions, session_conversion_scores_run, session_facts
from tests.builders import session_case


def area_under_curve(rows):
    """How often a session that ordered has a higher score than one that did not; ties count half."""
    yes = [r.score for r in rows if r.is_order_created]
    no = [r.score for r in rows if not r.is_order_created]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_held_out_visitors(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        sessions = spark.read.parquet(f"{folder}/website_sessions.parquet")
        rows = session_conversion_scores_run(spark, folder).collect()
        assert len(rows) == sessions.count() and all(0 <= r.score <= 1 for r in rows)
        held_out = {r.website_session_id for r in sessions.where("user_id % 5 = 0").collect()}
        judged = [r for r in rows if r.is_held_out]
        assert {r.website_session_id for r in judged} == held_out
        if len({r.is_order_created for r in judged}) == 2:
            assert area_under_curve(judged) >= 0.9


def test_one_outcome_and_no_sessions(spark):
    sessions, views, orders = session_case(spark)
    assert {r.score for r in score_sessions(session_facts(sessions, views, orders.limit(0))).collect()} == {0.0}
    assert score_sessions(session_facts(sessions.limit(0), views, orders)).count() == 0
    facts = session_facts(sessions, views, orders).where("website_session_id = 3").select(F.sort_array("facts")).first()[0]
    assert facts == ["campaign=nonbrand", "device=mobile", "landing=/home", "page=/cart", "page=/home", "pages=2", "repeat=0", "source=ads"]
