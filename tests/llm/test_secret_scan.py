"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import queries
from stationflow.llm.trigram_index import Indexer, trigram_query

NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT = rf"""(?i)({NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
ATOMS = st.sampled_from(["ab", "Cab", "é", "[a-c]", "[^ab]", "."])


def brute_force_secret_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            GENERIC.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in GENERIC]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def _compound_patterns(inner):
    return st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: "(?:{}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{0,2}", "{4,}?"])).map(
            lambda pair: "({}){}".format(*pair)
        ),
        inner.map("(?i:{})".format),
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.recursive(ATOMS, _compound_patterns, max_leaves=6), st.data())
def test_trigram_index_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), alphabet="abcABCé"))
    query = trigram_query(pattern)
    assert Indexer([query]).segment(pa.array(["", text])).candidates(query)[1]
