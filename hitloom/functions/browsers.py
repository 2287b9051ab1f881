"""Browser detection from user agents, and per-browser distributions for the salted data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BrowserFamily:
    """A browser family with the price and latitude distributions of its salted requests."""

    name: str
    price_low: int
    price_scale: int
    latitude_low: int
    latitude_high: int

    @property
    def price_high(self) -> int:
        """Exclusive upper bound on salted prices."""
        return self.price_low + self.price_scale - 1


# Recognized browsers in order of precedence, followed by the fallback family.
# Arguments: name, minimum price, price distribution scale, minimum and maximum latitude.
BROWSERS = (
    BrowserFamily("Opera", 270, 370, -45, 50),
    BrowserFamily("Chrome", 180, 280, -20, 10),
    BrowserFamily("Firefox", 90, 190, -20, 70),
)
OTHER = BrowserFamily("other", 0, 100, -89, 89)
FAMILY_NAMES = tuple(family.name for family in (*BROWSERS, OTHER))

_LINE_BREAKS = "\n\r\u0085\u2028\u2029"


def browser_name(user_agent: Column) -> Column:
    """Return the highest-precedence browser name found in the user agent, or null.

    Matching is case-sensitive. A user agent containing a line break never matches.
    """
    name = F.when(
        reduce(or_, map(user_agent.contains, _LINE_BREAKS), user_agent.isNull()), None
    )
    for browser in BROWSERS:
        name = name.when(user_agent.contains(browser.name), browser.name)
    return name


def browser_family(user_agent_col: str = "user_agent") -> Column:
    """Return a ``family`` column: the browser name, or ``other`` if unrecognized or null."""
    return F.coalesce(browser_name(F.col(user_agent_col)), F.lit(OTHER.name)).alias(
        "family"
    )


def case_by_family(
    family: Column, value_fn: Callable[[BrowserFamily], Column | int]
) -> Column:
    """Build a CASE expression that returns the result of ``value_fn`` for each row's family."""
    first, *rest = BROWSERS
    case_expr = F.when(family == first.name, value_fn(first))
    for browser in rest:
        case_expr = case_expr.when(family == browser.name, value_fn(browser))
    return case_expr.otherwise(value_fn(OTHER))


def major_version(user_agent: Column, family: Column) -> Column:
    """Extract the version string from the first ``<family>/<digits>`` match, or null if none."""
    digits = case_by_family(
        family,
        lambda browser: F.regexp_extract(user_agent, f"{browser.name}/([0-9]+)", 1),
    )
    return F.nullif(digits, F.lit(""))
