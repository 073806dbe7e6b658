"""Properties over whole tables and brute-force checks of the text rules."""

# Period, title and site strings below are generated for the test, not real data.

from __future__ import annotations

import calendar
import random
import re

from pyspark.sql import functions as F

from trialscope.functions.periods import with_months
from trialscope.operators import clean as CL
from trialscope.operators import score as S
from trialscope.sources.tables import scan_master

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _month_py(raw):
    """The month rules written plainly in Python, for comparison."""
    if raw is None:
        return None
    s = raw.strip()
    if not s:
        return None
    for sep in "-./":
        m = re.fullmatch(r"(\d{4})" + re.escape(sep) + r"(1[0-2]|0[1-9]|[1-9])" + re.escape(sep)
                         + r"(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])", s, re.ASCII)
        if m:
            y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3).strip())
            if 1 <= y and d <= calendar.monthrange(y, mo)[1]:
                return f"{y:04d}-{mo:02d}"
    if re.fullmatch(r"\d{4}[-./](1[0-2]|0[1-9]|[1-9])", s, re.ASCII):
        return f"{s[:4]}-{int(s[5:]):02d}"
    m = re.search(r"(\d{4})\s*년\s*(\d{1,2})\s*월", s, re.ASCII)
    if m:
        return f"{m.group(1)}-{int(m.group(2)):02d}"
    m = re.search(r"(\d{4})\s*년", s, re.ASCII)
    if m:
        return m.group(1)
    digits = re.sub(r"[^0-9]", "", s)
    if len(digits) >= 6:
        return f"{digits[:4]}-{digits[4:6]}"
    if len(digits) == 4:
        return digits
    return None


def _period_py(raw):
    if raw is None or not raw.strip():
        return None, None
    parts = re.split(r"\s*[~\-–]\s*", raw.strip())
    return _month_py(parts[0]), (_month_py(parts[1]) if len(parts) >= 2 else None)


def _random_period(rng):
    y = str(rng.randint(1999, 2030))
    mo = rng.choice(["1", "01", "9", "12", "13", "00"])
    d = rng.choice(["1", "05", "29", "30", "31", " 5"])
    sep = rng.choice("-./")
    piece = rng.choice([
        f"{y}{sep}{mo}{sep}{d}", f"{y}{sep}{mo}", f"{y}년 {mo}월", f"{y} 년{mo} 월", f"{y}년", y,
        f"{y}{mo}{d}", "미정", "", f"{y}{sep}{mo}{sep}", rng.choice(WS) + f"{y}.{mo}" + rng.choice(WS)])
    joiner = rng.choice([" ~ ", " - ", "–", "~", " ", ""])
    second = rng.choice([piece, f"{rng.randint(2000, 2030)}년 {rng.randint(1, 12)}월", ""])
    return rng.choice([piece, piece + joiner + second, None])


def test_periods_match_plain_rules(spark):
    rng = random.Random(7)
    values = [_random_period(rng) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, period string")
    got = {r["i"]: (r["start_month"], r["end_month"]) for r in with_months(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == _period_py(v), v


def _status_py(title):
    pattern = re.compile(r"^\s*[\[\(【]?\s*(승인완료|모집중|모집완료|종료)\s*[\]\)】]?\s*[-–:·•]?\s*")
    if title is None:
        return "", None
    base = title.strip()
    m = pattern.match(base)
    if m:
        return m.group(1), pattern.sub("", base, count=1).strip()
    return "", base


def test_status_prefix_matches_plain_rule(spark):
    rng = random.Random(11)
    words = ["승인완료", "모집중", "모집완료", "종료", "종료 후", "모집"]
    titles = []
    for _ in range(400):
        t = (rng.choice(["", " ", "　", " "]) + rng.choice(["", "[", "(", "【"]) + rng.choice(["", " "])
             + rng.choice(words) + rng.choice(["", " "]) + rng.choice(["", "]", ")", "】"])
             + rng.choice(["", " ", "\t"]) + rng.choice(["", "-", "–", ":", "·", "•"]) + rng.choice(["", "  "])
             + rng.choice(["신약 시험", "", "2상 시험 ", "[모집중] 중복"]))
        titles.append(rng.choice([t, None]) if rng.random() < 0.05 else t)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    got = {r["i"]: (r["status"], r["title"]) for r in CL.split_status_title(df).collect()}
    for i, t in enumerate(titles):
        assert got[i] == _status_py(t), repr(t)


def test_scores_in_range(spark, sf_mid):
    scored = S.score_trials(scan_master(spark, sf_mid))
    bad = scored.filter((F.col("total_score") < 0) | (F.col("total_score") > 100)
                        | (F.col("total_score_adjusted") > F.col("total_score"))
                        | ~F.col("A").between(0, 30) | ~F.col("B").between(0, 25)
                        | ~F.col("C").between(0, 25) | ~F.col("D").between(0, 20))
    assert bad.count() == 0


def _quotas_py(counts: dict[str, int], n: int) -> dict[str, tuple[int, int]]:
    """The slot allocation rules written as a plain loop, for comparison."""
    cats = sorted(counts, key=lambda c: (-counts[c], c))
    total = sum(counts.values())
    lo, hi = max(1, n // 20), n // 2
    quota = {}
    for c in cats:
        raw = int(n * (counts[c] / total))
        if c == "Cancer":
            q = min(raw, int(n * 0.7))
        elif counts[c] < lo:
            q = counts[c]
        else:
            q = min(max(raw, lo), hi)
        quota[c] = min(q, counts[c])
    left = n - sum(quota.values())
    if left > 0:
        for c in cats:
            add = min(left, counts[c] - quota[c])
            if add > 0:
                quota[c] += add
                left -= add
    elif left < 0:
        biggest = max(cats, key=lambda c: (quota[c], -cats.index(c)))
        quota[biggest] += left
    out, slots = {}, n
    for c in cats:
        take = max(0, min(quota[c], slots))
        slots -= take
        out[c] = (quota[c], take)
    return out
