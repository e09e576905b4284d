"""Department URL arrays: splitting, flattening and reading slugs and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_departments(text) -> Column:
    """Split on single spaces keeping empty pieces: '' gives [''] and null gives [null]."""
    c = _col(text)
    return F.when(c.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split(c, " ", -1))


def split_flatten(values) -> Column:
    """Split every element on single spaces and flatten; a null element stays one null."""
    return F.flatten(F.transform(_col(values), lambda x: split_departments(x)))


def trailing_letters(value) -> Column:
    """The trailing run of ASCII letters and hyphens; null if the value ends otherwise."""
    return F.nullif(F.regexp_extract(_col(value), r"([-a-zA-Z]+)\z", 1), F.lit(""))


def department_labels(departments) -> Column:
    """Per element of a department URL array, its trailing letters (the slug label)."""
    return F.transform(_col(departments), trailing_letters)


def last_path_segment(value) -> Column:
    """Text after the last '/'; null if none, or if the value is null, empty or ends in '/'."""
    return F.nullif(F.regexp_extract(_col(value), r"/([^/]+)\z", 1), F.lit(""))
