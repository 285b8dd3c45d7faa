from collections import Counter

import pytest

from tallyhouse.operators.quarantine import sample_per_reason
from tallyhouse.tables import QUARANTINE
from tests.support import make_df, collect_sorted_rows, parse_utc

STRATUM_SIZES = {"COMMON": 3000, "common": 400, "": 3}


@pytest.fixture(scope="module")
def quarantine(spark):
    reasons = Counter(STRATUM_SIZES).elements()
    rows = [
        (n, "f", None, "same text", reason, parse_utc("2026-01-01"))
        for n, reason in enumerate(reasons)
    ]
    return make_df(spark, QUARANTINE.schema, rows)


def test_samples_up_to_limit_per_reason_without_replacement(quarantine):
    sample_df = sample_per_reason(quarantine, 100)
    assert Counter(collect_sorted_rows(sample_df, "error_reason", "reason_rows")) == {
        (reason, size): min(size, 100) for reason, size in STRATUM_SIZES.items()
    }
    records_df = sample_df.drop("reason_rows")
    assert (
        len(
            set(collect_sorted_rows(records_df))
            & set(collect_sorted_rows(quarantine, *records_df.columns))
        )
        == 203
    )


def test_sample_is_uniform_and_deterministic(quarantine):
    sample_df = sample_per_reason(quarantine, 300)
    bucket_counts = Counter(
        row_id // 1000
        for row_id, in collect_sorted_rows(
            sample_df.filter("error_reason = 'COMMON'"), "id"
        )
    )
    assert bucket_counts == pytest.approx({0: 100, 1: 100, 2: 100}, abs=30)
    assert collect_sorted_rows(
        sample_per_reason(quarantine.repartition(5), 300)
    ) == collect_sorted_rows(sample_df)
