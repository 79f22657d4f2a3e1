"""Business constants of the marketplace mart, gathered in one frozen configuration.

The defaults keep the mart's established definitions exactly, including their quirks (an order
count of exactly 11 falls in no segment; rows without a mean order cost rank first).  Every operator takes
a ``MartConfig`` so that other literals, thresholds or presets can be passed without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Order statuses as stored in the source system (Russian): delivered, canceled.
DELIVERED = "Доставлено"
CANCELED = "Отменено"

# Payment types the features look at (Russian): promo code, money transfer.
PROMO_CODE = "промокод"
MONEY_TRANSFER = "денежный перевод"

# Order-count segment labels (Russian), with U+2014 em dashes: "1 order", "2 — 5 orders",
# "6 — 10 orders", "11 and more orders", and "Unknown" for counts that match no band.
SEGMENT_ONE = "1 заказ"
SEGMENT_TWO_FIVE = "2 — 5 заказов"
SEGMENT_SIX_TEN = "6 — 10 заказов"
SEGMENT_ELEVEN_PLUS = "11 и более заказов"
SEGMENT_UNKNOWN = "Неизвестно"

# Capitalised Russian month names in the nominative case, January to December.
RU_MONTHS = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)

# Bands are (label, lowest count, highest count); None means unbounded on that side.
# The default preset starts the last band at 12, so a person with exactly 11 orders is unknown.
DEFAULT_BANDS = (
    (SEGMENT_ONE, 1, 1),
    (SEGMENT_TWO_FIVE, 2, 5),
    (SEGMENT_SIX_TEN, 6, 10),
    (SEGMENT_ELEVEN_PLUS, 12, None),
)

# Corrected preset: the last band starts at exactly 11 orders.
CORRECTED_BANDS = (
    (SEGMENT_ONE, 1, 1),
    (SEGMENT_TWO_FIVE, 2, 5),
    (SEGMENT_SIX_TEN, 6, 10),
    (SEGMENT_ELEVEN_PLUS, 11, None),
)


@dataclass(frozen=True)
class MartConfig:
    """Literals and thresholds of the mart and its reports."""

    delivered: str = DELIVERED
    canceled: str = CANCELED
    promo_code: str = PROMO_CODE
    money_transfer: str = MONEY_TRANSFER
    # Regions kept in scope: the ``top_n_regions`` with most delivered or canceled orders.
    top_n_regions: int = 3
    # Review scores above ``max_score`` were stored multiplied by ``score_divisor``.
    max_score: int = 5
    score_divisor: int = 10
    # Installment orders are those with more than this many installments.
    min_installments: int = 1
    bands: tuple = DEFAULT_BANDS
    unknown_segment: str = SEGMENT_UNKNOWN
    # Report 2: rows with at least ``min_orders`` orders, first ``top_k`` rows.
    min_orders: int = 3
    top_k: int = 15
    nulls_first: bool = True
    # Report 4: cohort year and month names.
    cohort_year: int = 2023
    month_names: tuple = field(default=RU_MONTHS)

    @property
    def statuses(self) -> tuple:
        return (self.delivered, self.canceled)

    def with_(self, **changes) -> "MartConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = MartConfig()
