"""Property tests: Spark expressions and the HTML tree against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pubtrends.functions import parse_post_time
from pubtrends.operators.htmldom import parse, select, value_of


def python_parse(raw: str):
    """The accepted time shapes, parsed with the standard library."""
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})", raw):
            t = dt.datetime.strptime(raw.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S%z")
            return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if re.fullmatch(r"[0-9]{8}T[0-9]{6}", raw):
            return dt.datetime.strptime(raw, "%Y%m%dT%H%M%S")
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return dt.datetime.strptime(raw, "%Y-%m-%d")
    except ValueError:
        return None
    return None


digits = lambda n: st.text("0123456789", min_size=n, max_size=n)
iso = st.builds(lambda d, t, z: f"{d[:4]}-{d[4:6]}-{d[6:]}T{t[:2]}:{t[2:4]}:{t[4:]}{z}",
                st.sampled_from(["20170101", "20160229", "20170229", "20171231", "20181301", "20180431", "19990615"]),
                st.sampled_from(["000000", "235959", "120000", "240000", "126000", "091530"]),
                st.sampled_from(["Z", "+00:00", "+01:00", "-05:30", "+14:00", "+1:00", ""]))
raw_times = st.one_of(
    iso,
    st.builds(lambda d, t: f"{d}T{t}", st.sampled_from(["20170304", "20170230", "20181231"]), digits(6)),
    st.sampled_from(["2017-03-04", "2017-02-30", "2018", "Sunday 12 March 2017", " 2017-03-04", "2017-03-04 ", ""]),
    st.text(max_size=12),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_times, min_size=200, max_size=200, unique=True))
def test_parse_post_time_agrees_with_python(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = dict(df.select("raw", parse_post_time("raw").alias("t")).collect())
    for r in raws:
        assert got[r] == python_parse(r), r


# ---- HTML -----------------------------------------------------------------------

words = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=8)


@st.composite
def trees(draw, depth=0):
    tag = draw(st.sampled_from(["div", "span", "section", "em", "b"]))
    cls = draw(st.sampled_from(["", "x", "y", "x y"]))
    text = draw(words)
    children = draw(st.lists(trees(depth=depth + 1), max_size=3)) if depth < 3 else []
    return (tag, cls, text, children)


def render(node) -> str:
    tag, cls, text, children = node
    attr = f' class="{cls}"' if cls else ""
    return f"<{tag}{attr}>{htmllib.escape(text)}{''.join(render(c) for c in children)}</{tag}>"


def all_text(node) -> str:
    return node[2] + "".join(all_text(c) for c in node[3])


def nodes_with_class(node, cls):
    out = [node] if cls in node[1].split() else []
    for c in node[3]:
        out.extend(nodes_with_class(c, cls))
    return out


@settings(max_examples=150, deadline=None)
@given(st.lists(trees(), min_size=1, max_size=4))
def test_class_selection_and_text_round_trip(forest):
    root = parse("<body>" + "".join(render(t) for t in forest) + "</body>")
    want = [all_text(n) for t in forest for n in nodes_with_class(t, "x")]
    assert [value_of(e, None) for e in select(root, ".x")] == want
