"""Column functions against plain-Python definitions on random text."""

from __future__ import annotations

import base64
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.functions.text import (BAD_WORDS, GOOD_WORDS, base64_key, digit_count, mask_card,
                                       word_matches)

# Digits, separators, other scripts' digits (which are not ASCII digits) and blanks.
CARD_TEXT = st.text(alphabet=st.sampled_from(list("0123456789-  x٣७\n")), max_size=40)
WORD_TEXT = st.lists(st.sampled_from(["good", "Good", "GOOD,", "sad", "bad", "happy", "helpful",
                                      "angry", "ｇｏｏｄ", "ok", " ", "\t", "\n", " ", "　",
                                      "\x0b", "\x0c"]), max_size=12).map("".join)


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CARD_TEXT, min_size=1, max_size=40))
def test_mask_card_matches_first_twelve_ascii_digits(spark, values):
    want = [re.sub(r"[0-9]{12}", "*" * 12, v, count=1, flags=re.ASCII) for v in values]
    assert _spark_values(spark, values, mask_card) == want
    assert _spark_values(spark, values, digit_count) == [len(re.findall(r"[0-9]", v)) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20))
def test_base64_key_is_standard_base64(spark, values):
    want = [base64.b64encode(v.encode("utf-8")).decode("ascii") for v in values]
    assert _spark_values(spark, values, base64_key) == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WORD_TEXT, min_size=1, max_size=30))
def test_word_matches_split_on_ascii_whitespace(spark, values):
    words = GOOD_WORDS + BAD_WORDS
    want = [[t for t in re.split(r"[ \t\n\r\x0b\x0c]+", v.lower()) if t in words] for v in values]
    assert _spark_values(spark, values, lambda c: word_matches(c, words)) == want
