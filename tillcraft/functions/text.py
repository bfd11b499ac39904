"""Tokenisation shared by language detection, translation and sentiment scoring.

A text is split on runs of whitespace (spaces, tabs, line breaks).  A token's
normal form has the punctuation below stripped from both ends and is
lower-cased; tokens whose normal form is empty are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters stripped from both ends of a token: . , ; : ! ? ( ) [ ] … " '
STRIP_CHARACTERS = ".,;:!?()[]…\"'"


def words(text: Column) -> Column:
    """Whitespace-separated tokens as written (no empty tokens)."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != "")


def strip_token(token: Column) -> Column:
    """A token without leading and trailing punctuation, case kept."""
    return F.btrim(token, F.lit(STRIP_CHARACTERS))


def normal_form(token: Column) -> Column:
    """Lower-cased token without leading and trailing punctuation."""
    return F.lower(strip_token(token))


def stripped_tokens(text: Column) -> Column:
    """Tokens with punctuation stripped, case kept; empty ones dropped."""
    return F.filter(F.transform(F.split(text, r"\s+"), strip_token), lambda t: t != "")


def normal_tokens(text: Column) -> Column:
    """Normal forms of the tokens of a text, empty ones dropped."""
    return F.transform(stripped_tokens(text), F.lower)


def count_char(text: Column, char: str) -> Column:
    """Number of occurrences of one character in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
