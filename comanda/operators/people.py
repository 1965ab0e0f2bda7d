"""Accounts that probably belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import strip_ws
from ..sources.snapshots import materialize

#: Most single-character edits between two names, and between two emails up to their '@'.
NAME_EDITS = 2
EMAIL_EDITS = 1


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts without the marks that Unicode decomposition splits off."""
    def plain(text: str | None) -> str | None:
        return text and "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))

    return texts.map(plain, na_action="ignore")


def _one_less(text: str) -> Column:
    """A text, and the text without each one of its characters. Texts that are
    one edit apart have one of these in common."""
    t = F.col(text)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.length(t)),
        lambda i: F.when(i == 0, t).otherwise(F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t))))))


def _near_emails(accounts: DataFrame) -> DataFrame:
    """Pairs ``(parte, otra)`` of near email parts in both orders, equal ones too."""
    short = materialize(accounts.select("parte").distinct().select("parte", F.explode(_one_less("parte")).alias("_corta")), "comanda", "email_parts")
    pairs = short.join(short.withColumnRenamed("parte", "otra"), "_corta").select("parte", "otra").distinct()
    return pairs.withColumn("distancia_correo", F.levenshtein("parte", "otra", EMAIL_EDITS)).where("distancia_correo >= 0")


def _start(piece: Column, length: Column) -> Column:
    return F.floor(piece * length / F.lit(NAME_EDITS + 1)).cast("int")


def _pieces() -> Column:
    """A name cut into one piece more than the edits allowed, so that one piece stays whole."""
    n = F.length("plano")
    return F.transform(F.sequence(F.lit(0), F.lit(NAME_EDITS)), lambda i: F.struct(
        n.alias("largo"), i.alias("trozo"), F.col("plano").substr(_start(i, n) + 1, _start(i + 1, n) - _start(i, n)).alias("texto")))


def _places() -> Column:
    """Where a whole piece of a near name can lie in this one, for each length
    that the near name can have. Edits before the piece can move it by as many
    places, and those after it must make up for the rest of the difference."""
    n, edits = F.length("plano"), F.lit(NAME_EDITS)

    def of_piece(length: Column, i: Column) -> Column:
        start, more = _start(i, length), n - length
        moves = F.sequence(-edits, edits)
        fits = F.filter(moves, lambda m: (F.abs(m) <= i) & (F.abs(m - more) <= edits - i) & (start + m >= 0))
        size = _start(i + 1, length) - start
        return F.transform(fits, lambda m: F.struct(
            length.alias("largo"), i.alias("trozo"), F.col("plano").substr(start + m + 1, size).alias("texto")))

    lengths = F.sequence(F.greatest(n - edits, F.lit(0)), n + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(
        F.transform(F.sequence(F.lit(0), edits), lambda i: of_piece(length, i))))))


def same_person(accounts: DataFrame) -> DataFrame:
    """Pairs of ``accounts(correo, nombre)`` whose names are at most two edits
    apart and whose emails, up to the '@', at most one: ``correo_a`` (the
    smaller), ``correo_b`` and both distances.

    Case, accents and extra spaces in names don't count; accounts without a name
    have no pairs. Accounts only meet if their emails are near and they have a
    piece of their names in common, so a frequent surname or an email part that
    very many use brings few together. Nothing near is passed over.
    """
    name = F.regexp_replace(strip_ws(without_accents(F.lower("nombre"))), r"(?U)\s+", " ")
    people = materialize(accounts.where("nombre is not null and correo is not null").select(
        "correo", F.substring_index("correo", "@", 1).alias("parte"), name.alias("plano")), "comanda", "people")
    key = ["otra", "largo", "trozo", "texto"]
    seeking = people.join(_near_emails(people), "parte").select(
        F.col("correo").alias("correo_a"), F.col("plano").alias("_a"), "otra", "distancia_correo", F.explode(_places()).alias("_p")).select("*", "_p.*")
    held = people.select(F.col("correo").alias("correo_b"), F.col("plano").alias("_b"), F.col("parte").alias("otra"), F.explode(_pieces()).alias("_p")).select("*", "_p.*")
    met = seeking.drop("_p").join(held.drop("_p"), key).where("correo_a < correo_b")
    near = met.withColumn("distancia_nombre", F.levenshtein("_a", "_b", NAME_EDITS)).where("distancia_nombre >= 0")
    return near.select("correo_a", "correo_b", "distancia_nombre", "distancia_correo").distinct()
