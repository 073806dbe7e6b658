"""Text pieces for the reference SQL kept beside the jobs (DuckDB dialect).

The reference SQL states what a job returns in plain SQL over the registry
tables, so tests can check the Spark job against an independent engine.
"""

from __future__ import annotations

from trialscope.functions.text import WS_CLASS


def utrim(expr: str) -> str:
    """Unicode-white-space trim of a SQL expression."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def text(expr: str) -> str:
    """NULL as empty text."""
    return f"coalesce({expr}, '')"


def any_contains(expr: str, words: list[str]) -> str:
    """SQL OR of substring tests."""
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


def numeric_key(expr: str) -> str:
    """Trimmed all-digit key as BIGINT, else NULL."""
    t = utrim(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


MASTER_LIST = ("sn, status, title, sponsor, location, disease_group, disease, phase, period, start_month, "
               "end_month, sex, age, target, approved_on, modified_on, inquiry, site_1, site_2, site_3, "
               "site_4, site_5, views, registered_on")
