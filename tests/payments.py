"""A small payment history with dirty data, and a pure-Python reference rollup."""

import math
import random
from datetime import date, datetime, timedelta

from tests.helpers import INF, NAN

EPOCH = datetime(1970, 1, 1)
PAYMENT_SCHEMA = "case_id long, num_group1 long, num_group2 long, x_A double, x_D date, x_M string, x_L boolean"


def random_payments(seed: int) -> list[tuple]:
    """Generate shuffled rows with nulls, NaNs and duplicates, skewed so that about half belong to one case."""
    rng = random.Random(seed)
    keys = {
        (max(0, rng.randint(-30, 30)), rng.randint(0, 9), rng.randint(0, 9))
        for _ in range(200)
    }
    dates = [
        None,
        *(date(1970, 1, 1) + timedelta(rng.randint(-9000, 9000)) for _ in range(4)),
    ]
    amounts = [None, NAN, -INF, -1.5, 0.0, 2.25, 7.0, 7.0]
    texts = [None, "", "a", "Z", "ｚ", "𝐙"]
    choices = [amounts, dates, texts, [None, True, False]]
    rows = [(*key, *map(rng.choice, choices)) for key in sorted(keys)]
    rows += rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def reference_rollup(rows: list[tuple]) -> list[tuple]:
    """Compute the expected per-case rollup of rows from :func:`random_payments`."""
    result = []
    for case_id in {row[0] for row in rows}:
        case_rows = sorted(
            (row for row in rows if row[0] == case_id), key=lambda row: row[1:3]
        )
        amounts, dates, texts, flags = (
            [row[i] for row in case_rows if row[i] is not None] for i in range(3, 7)
        )
        max_amount = max(
            amounts, key=lambda amount: (not math.isnan(amount), amount), default=None
        )
        mean_amount = sum(amounts) / len(amounts) if amounts else None
        total_millis = sum((day - EPOCH.date()).days for day in dates) * 86_400_000
        mean_date = (
            EPOCH + timedelta(milliseconds=math.trunc(total_millis / len(dates)))
            if dates
            else None
        )
        last_row = case_rows[-1]
        other_aggs = (
            max(texts, default=None),
            last_row[5],
            max(flags, default=None),
            last_row[6],
        )
        result.append(
            (
                case_id,
                max_amount,
                last_row[3],
                mean_amount,
                max(dates, default=None),
                last_row[4],
                mean_date,
                *other_aggs,
            )
        )
    return result
