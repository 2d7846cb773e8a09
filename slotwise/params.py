"""Parameters of the study: which pick lines count, and for which site.

Sites are known by an unpadded number ('864') in the assortment, attribute
and forecast sources, and by the same number zero-padded to five characters
('00864') in the pick archive.  Both spellings derive from one parameter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Codes of the shared valid-line rule: a cancelled line status, pick control
# characters to drop, and pick types that are not real picking work.
CANCELLED_STATUS = "99"
EXCLUDED_CONTROL_CHARS = ("#", "T")
EXCLUDED_PICK_TYPES = ("DUMMY WRAP AND LABEL", "RSI", "DNR")
VALID_PERIOD_FLAG = "Y"

FULL_CASE = "FULL CASE"
BREAKPACK = "CONVEY BREAKPACK"
ACTIVE_STATUS = "A"
# Value counted in place of every inactive item by the assortment report's
# active count (see operators.assortment).
INACTIVE_SENTINEL = 0

SITE_CODE_WIDTH = 5


def pad_site(site: str) -> str:
    """'864' -> '00864', the spelling used by the pick archive."""
    return site.rjust(SITE_CODE_WIDTH, "0")


@dataclass(frozen=True)
class PickScope:
    """Which valid pick lines a demand query reads.

    ``None`` drops a condition.  ``site`` is the unpadded site number.
    """

    site: str | None = "864"
    years: tuple[str, ...] | None = ("2023",)
    business_unit: str | None = "CONTRACT"
    periods: tuple[str, ...] | None = ("1_CTS", "2_CTS", "3_CTS")
    hub: str | None = "Holtor Hub"
    pick_type: str | None = FULL_CASE

    @property
    def site_code(self) -> str | None:
        return None if self.site is None else pad_site(self.site)

    def with_(self, **changes) -> PickScope:
        return replace(self, **changes)


# The pick-type summary reads every pick type; per-item demand reads one
# period and no hub; the item master reads three periods of one hub.
SUMMARY_SCOPE = PickScope(pick_type=None)
DEMAND_SCOPE = PickScope(periods=("4_CTS",), hub=None)
MASTER_DEMAND_SCOPE = PickScope()


@dataclass(frozen=True)
class MasterScope:
    """Item master parameters: demand lines, attribute site, forecast snapshot.

    ``detail_site=None`` takes every site's attribute rows (fan-out across sites).
    """

    demand: PickScope = MASTER_DEMAND_SCOPE
    detail_site: str | None = "864"
    forecast_site: str = "864"
    run_date: dt.date = dt.date(2023, 5, 2)
    distinct: bool = True

    def with_(self, **changes) -> MasterScope:
        return replace(self, **changes)


DEFAULT_MASTER = MasterScope()
PARETO_THRESHOLD = 0.85
HORIZON_WEEKS = 2
CLUSTERS = 6
SEED = 42
