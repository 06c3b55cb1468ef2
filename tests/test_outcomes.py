import datetime as dt

from kredo import jobs
from kredo.operators import outcomes
from tests.helpers import by_key, shipments_df

DAY = dt.date(2024, 7, 31)


def test_company_shipments_by_buyer_category(spark):
    rows = [("a", "2024-08-20 10:00", 1, 100, 1, 1, 9)] * 3 + [("b", "2024-08-21 10:00", 1, 100, 0, 0, 7), (None, "2024-08-21 10:00", 1, 5, 0, 0, 7)]
    rows += [("a", "2024-08-22 10:00", 2, 100, 0, 0, 8), ("a", "2024-08-22 10:00", None, 100, 0, 0, 7), ("b", "2024-05-01 10:00", 3, 1, 0, 0, 7)]
    (row,) = outcomes.company_buyer_quality(shipments_df(spark, rows)).collect()
    assert (row.company_id, row.shipments, row.unrated) == (1, 5, 1)
    assert row.good + row.fine + row.bad == 4 and row.bad_share == row.bad / 5


def test_outcome_of_ratings(spark):
    rows = [("a", "2024-07-20 10:00", 1, 100, 0, 0, 7), ("b", "2024-07-20 10:00", 1, 100, 0, 0, 7), ("c", "2024-07-21 10:00", 1, 100, 0, 0, 7)]
    # Made-up later shipments: inside the 30 days, after them, cancelled, and of a buyer who was not rated.
    rows += [("a", "2024-08-01 00:00", 1, 1, 1, 0, 9), ("a", "2024-08-30 23:59", 1, 1, 0, 0, 7), ("b", "2024-08-02 10:00", 1, 1, 1, 0, 9)]
    rows += [("b", "2024-08-31 00:00", 1, 1, 1, 0, 9), ("c", "2024-08-02 10:00", 1, 1, 1, 0, 8), ("d", "2024-08-02 10:00", 1, 1, 1, 0, 9)]
    found = by_key(outcomes.rating_outcome_check(shipments_df(spark, rows), DAY).collect(), "rating_category")
    assert set(found) == {"Good", "Fine", "Bad"}
    (full,) = (r for r in found.values() if r.buyers)
    assert (full.buyers, full.returning_buyers, full.shipments, full.returns) == (3, 2, 3, 2)
    assert full.return_share == 2 / 3 and full.mean_buyer_return_share == 0.75
    assert all((r.shipments, r.return_share) == (0, None) for r in found.values() if not r.buyers)


def test_restated_ratings(spark):
    early = shipments_df(spark, [(p, "2024-07-20 10:00", 1, 100, 0, 0, 7) for p in "abc"])
    assert outcomes.rating_restatement(early, DAY).count() == 0
    late = shipments_df(spark, [("d", "2024-07-20 10:00", 1, 100, 0, 0, 7), ("e", "2024-08-02 10:00", 1, 100, 0, 0, 7)], 10)
    cancelled = early.where("customer_phone = 'a'").selectExpr("* except (shipment_status_id, updated_at)", "8 as shipment_status_id", "updated_at")
    both = early.unionByName(late.unionByName(cancelled).selectExpr("* except (updated_at)", "timestamp_ntz'2024-08-05 00:00:00' as updated_at"))
    found = by_key(outcomes.rating_restatement(both, DAY).collect())
    assert {k: r.change for k, r in found.items()} == {"a": "removed", "d": "added"}
    assert found["a"].now_rating is None and found["d"].then_category is None


def test_split_buyers_and_their_merged_rating(spark):
    when = [f"2024-08-{d} 10:00" for d in (10, 14, 20, 25)]
    spelled = shipments_df(spark, [(p, w, 1, 900, 0, 0, 7) for p in ("9876543210", "+91 9876543210") for w in when] + [("9000000001", when[0], 1, 5, 0, 0, 7)])
    one = spelled.where("customer_phone like '%543210'").selectExpr("* except (customer_phone)", "'9876543210' as customer_phone")
    (row,) = outcomes.split_buyer_exposure(spelled).collect()
    (merged,) = outcomes.customer_ratings(one).collect()
    assert (row.phone_number, row.rated_spellings) == ("9876543210", 2)
    assert (row.merged_rating, row.merged_category, row.merged_limit) == (merged.customer_rating, merged.rating_category, merged.limit)


def test_first_run_needs_shipments_only(spark, tmp_path):
    shipments_df(spark, [(p, "2024-08-20 10:00", 1, 100, 0, 0, 7) for p in "ab"]).write.parquet(f"{tmp_path}/shipments.parquet")
    store = f"{tmp_path}/store"
    assert jobs.first_rating_run(spark, str(tmp_path), store_root=store).count() == 2
    following = jobs.first_rating_run(spark, str(tmp_path), as_of=dt.date(2024, 9, 25), store_root=store)
    assert following.count() == 2  # both buyers are no longer active and keep their row
