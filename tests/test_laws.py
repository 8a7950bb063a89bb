"""Laws of the cleaning rules over generated cases, each batch checked in one Spark job."""

import datetime as dt
import random
import string

from hypothesis import given, settings, strategies as st

from palletwise.functions.cleaning import canonical_key, clean_money, parse_date
from palletwise.__main__ import job_names

WORDS = st.lists(st.text(alphabet=string.ascii_lowercase + string.digits, min_size=1, max_size=6), min_size=1, max_size=5)
SEPARATORS = [" ", "  ", " - ", ", ", "\t", " – ", "/", "é"]


@settings(max_examples=5, deadline=None)
@given(st.lists(WORDS, min_size=20, max_size=40), st.randoms(use_true_random=False))
def test_canonical_key_ignores_case_punctuation_blanks_and_order(spark, cases, rnd):
    rows = []
    for words in cases:
        shuffled = words[:]
        rnd.shuffle(shuffled)
        sep = rnd.choice(SEPARATORS)
        variant = (" " if rnd.random() < 0.5 else "") + sep.join(w.upper() if rnd.random() < 0.5 else w for w in shuffled) + " "
        rows.append((" ".join(words), variant, " ".join(sorted(words))))
    df = spark.createDataFrame(rows, "plain string, variant string, want string")
    got = df.select(canonical_key("plain").alias("a"), canonical_key("variant").alias("b"), "want").collect()
    assert all(r.a == r.b == r.want for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=30, max_size=60))
def test_every_date_style_parses_back(spark, dates):
    rows = []
    for d in dates:
        rows += [(d.isoformat(), d), (d.strftime("%d/%m/%Y"), d), (f"{d.strftime('%B')} {d.day}, {d.year}", d), (d.strftime("%B %d, %Y"), d)]
    df = spark.createDataFrame(rows, "s string, want date")
    assert all(r[0] == r[1] for r in df.select(parse_date("s"), "want").collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-99999, max_value=99999, places=2, allow_nan=False), min_size=30, max_size=60))
def test_money_reads_back_through_currency_text(spark, amounts):
    rnd = random.Random(7)
    rows = []
    for a in amounts:
        text = f"{abs(a):,.2f}" if rnd.random() < 0.5 else f"{abs(a):.2f}"
        rows.append(((rnd.choice(["RM ", "", "MYR "]) + ("-" if a < 0 else "") + text), a))
    df = spark.createDataFrame(rows, "s string, want decimal(12,2)")
    assert all(r[0] == r[1] for r in df.select(clean_money("s"), "want").collect())


def test_command_line_lists_the_jobs():
    names = job_names()
    assert "flagship_top_margin" in names and "star_tables" not in names and "metric_views" not in names
