"""Layout presets for the scheduled loads and their earlier draft versions."""

from sheetmart.layouts.agri import AgriLayout
from sheetmart.layouts.base import Layout
from sheetmart.layouts.industry import IndustryLayout
from sheetmart.layouts.total import TotalLayout
from sheetmart.marts import Mart

AGRI_LAYOUT = AgriLayout()
INDUSTRY_LAYOUT = IndustryLayout()
TOTAL_LAYOUT = TotalLayout()
LAYOUTS = (AGRI_LAYOUT, INDUSTRY_LAYOUT, TOTAL_LAYOUT)

AGRI_DRAFT = AgriLayout(complete_years_only=False)
INDUSTRY_DRAFT = IndustryLayout(exact_labels=True, complete_years_only=False)
TOTAL_DRAFT = TotalLayout(strict_periods=True, rates_by_period=False)
TOTAL_CHANGE_CHECK = TotalLayout(
    strict_periods=True, rates_by_period=False, draft_wording=True, last_visit_wins=True
)


def get_layout(mart: Mart) -> Layout:
    """Return the layout used by a mart's scheduled load."""
    return next(layout for layout in LAYOUTS if layout.mart.name == mart.name)
