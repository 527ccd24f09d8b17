"""Action flags: sensitive actions, action classes and Root calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditspark.constants import EVENT_CLASSES, SENSITIVE_ACTIONS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any_word(name: Column | str, words: Sequence[str]) -> Column:
    """True when the name contains one of ``words`` ignoring case; false for null."""
    lname = F.lower(_col(name))
    cond = F.lit(False)
    for w in words:
        cond = cond | lname.contains(w.lower())
    return F.coalesce(cond, F.lit(False))


def event_class_flag(counter: str, name: Column | str = "eventName") -> Column:
    """Flag of one action class (a key of ``EVENT_CLASSES``)."""
    return contains_any_word(name, EVENT_CLASSES[counter])


def is_sensitive_action(service: Column | str = "service", name: Column | str = "eventName") -> Column:
    """True when the action is on its own service's sensitive list (exact name)."""
    svc, n = _col(service), _col(name)
    cond = F.lit(False)
    for s, names in SENSITIVE_ACTIONS.items():
        cond = cond | ((svc == s) & n.isin(*names))
    return F.coalesce(cond, F.lit(False))


def is_root(col: Column | str = "userIdentitytype") -> Column:
    """True for calls made with the account's Root identity (exact text)."""
    return F.coalesce(_col(col) == "Root", F.lit(False))
