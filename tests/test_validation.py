"""Export validation: violation counts and quarantine of rows that would break a load."""

from __future__ import annotations

from builders import export_rows, params, shard_listing
from cartwheel.plans.audits import validate_export
from cartwheel.schemas import EXPORT_SCHEMA


def test_fatal_rows_are_quarantined_unchanged(spark, tmp_path):
    def ev(day, ts, **extra):
        return {"event_date": day, "event_timestamp": ts, "event_name": "page_view", "user_pseudo_id": "u", **extra}

    # Broken rows made up for the test: an impossible day, an unlisted day,
    # a repeated session key, a session id in the string slot, no user, and a
    # purchase without its ecommerce block.
    rows = [
        ev("20201201", 1),
        ev("20201301", 2),
        ev("20201202", 3),
        ev("20201201", 4, event_params=params(ga_session_id=[1, 2])),
        ev("20201201", 5, event_params=params(ga_session_id="7")),
        ev("20201201", 6, user_pseudo_id=None),
        ev("20201201", 7, event_name="purchase", ecommerce=None),
    ]
    export = export_rows(spark, rows)
    counts = validate_export(export, shard_listing(spark, ["20201201"]), str(tmp_path / "q"), str(tmp_path / "v"))
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("20201201", "null_ecommerce_on_purchase", 1),
        ("20201201", "null_user", 1),
        ("20201201", "repeated_session_id_key", 1),
        ("20201201", "session_id_not_int", 1),
        ("20201202", "unlisted_shard", 1),
        ("20201301", "bad_event_date", 1),
    ]
    quarantined = spark.read.schema(EXPORT_SCHEMA).parquet(str(tmp_path / "q"))
    assert sorted(r.event_timestamp for r in quarantined.collect()) == [2, 3, 4]
    original = export.where("event_timestamp IN (2, 3, 4)")
    assert quarantined.exceptAll(original).count() == 0 and original.exceptAll(quarantined).count() == 0
