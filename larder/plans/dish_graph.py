"""Graph jobs over dishes: dishes linked through shared menus, pairs of dishes often found together, and dish
records whose names are spelling variants of one another."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import collapse_blanks
from larder.operators.graph import bipartite_components, components_of_pairs
from larder.operators.pairs import pairs_together
from larder.plans.menu_tables import builtin_contract, current, flat_items
from larder.session import materialize


def dish_menu_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the dish-menu graph: per dish, the least dish
    id reachable through shared menus, and the component's dish count."""
    links = flat_items(spark, data_dir).filter(F.col("dish_id").isNotNull() & F.col("menu_id").isNotNull())
    comp = bipartite_components(links, "dish_id", "menu_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("dish_id", "component", "component_size")


def dish_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of dishes that stand together on at least five menus, and on how many."""
    return pairs_together(flat_items(spark, data_dir), "menu_id", "dish_id").select(
        F.col("a").alias("dish_a"), F.col("b").alias("dish_b"), F.col("shared").alias("shared_menus"))


def _fold(s):
    """Name key for fuzzy matching: case, blanks, accents and punctuation folded."""
    lowered = F.lower(collapse_blanks(s))
    no_marks = F.regexp_replace(F.translate(lowered, "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"),
                                r"[^\p{L}\p{N} ]", "")
    return F.trim(F.regexp_replace(no_marks, " +", " "))


def name_words(fold):
    """The folded name's distinct words with doubled letters collapsed, and how many ``letters`` each
    has as written: equal words for names differing only in case, blanks, accents, punctuation, word
    order or doubled letters."""
    return F.array_distinct(F.transform(F.split(fold, " "), lambda w: F.struct(
        F.regexp_replace(w, r"(\p{L})\1+", "$1").alias("word"), F.length(w).alias("letters"))))


def one_edit_keys(word):
    """The word and every string obtained by deleting one character.

    Two words one insertion, deletion or substitution apart always share one
    of these keys (a substitution at position i leaves both equal once i is deleted).
    """
    n = F.length(word)
    deletions = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, n)))
    return F.array_union(F.array(word), deletions)


def respelt_words(words: DataFrame, ratio: int = 20, shortest: int = 5) -> DataFrame:
    """``(word, spelling)`` for words that are misspellings, or have some, from ``(word, n)``,
    where ``n`` is the number of names with the word. ``letters`` is its length as mostly
    written, if that is not the length of ``word``.

    A word is a misspelling of its most frequent neighbour one edit away if that one stands in
    ``ratio`` times as many names. So two common words such as boiled and broiled stay apart,
    and so do two rare proper names. Each word follows one neighbour at
    most, so a rare word never bridges two common ones. Words with digits are left alone,
    and words of fewer than ``shortest`` letters have no misspellings, but can be one.
    """
    established = (F.col("letters") if "letters" in words.columns else F.length("word")) >= shortest
    spelt = words.filter(F.col("word").rlike(r"^\p{L}+$"))
    keyed = spelt.select("word", "n", established.alias("established"), F.explode(one_edit_keys(F.col("word"))).alias("key"))
    # One neighbour per key is enough: the most frequent one of all keys of a word is wanted.
    best = keyed.filter("established").groupBy("key").agg(F.max(F.struct("n", "word")).alias("best"))
    followed = keyed.join(best, "key").groupBy("word", "n").agg(F.max("best").alias("best")).filter(
        F.col("best.n") >= ratio * F.col("n"))
    return components_of_pairs(followed.select("word", F.col("best.word").alias("other")), "word", "other").select(
        F.col("node").alias("word"), F.col("component").alias("spelling"))


def dish_name_fuzzy_clusters(spark: SparkSession, data_dir: str,
                             tables: Sequence[str] = ("dish_csv", "dish_spelling_csv")) -> DataFrame:
    """Cluster current dishes whose names are spelling variants of one dish: those of the
    catalogue, and those typed from the menus by volunteers. ``tables`` have ids apart.

    Names belong together when they have the same words, whatever their order, case,
    accents, punctuation and doubled letters, once misspelt words are replaced (see
    :func:`respelt_words`). A cluster is named by its least dish id. The work is linear in the
    names' total length; no pairs of names are enumerated.
    """
    dishes = reduce(DataFrame.unionByName, [
        current(spark, data_dir, table, builtin_contract("dish")).select(F.col("id").alias("dish_id"), "name") for table in tables])
    keyed = dishes.withColumn("name_key", _fold(F.col("name"))).filter(F.col("name_key") != F.lit(""))
    names = materialize(keyed.groupBy("name_key").agg(F.min("dish_id").alias("least_id"), F.count(F.lit(1)).alias("dishes")),
                        "dish-names")
    words = names.select("name_key", F.inline(name_words(F.col("name_key"))))
    spellings = respelt_words(words.groupBy("word").agg(
        F.count_distinct("name_key").alias("n"), F.mode("letters", True).alias("letters")))
    phrases = words.join(spellings, "word", "left").groupBy("name_key").agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce("spelling", "word"))), " ").alias("phrase"))
    phrased = names.join(phrases, "name_key")
    clusters = phrased.groupBy("phrase").agg(F.min("least_id").alias("cluster_id"), F.sum("dishes").alias("cluster_size"),
                                             F.count(F.lit(1)).alias("variants"))
    return keyed.join(phrased.join(clusters, "phrase"), "name_key").select(
        "dish_id", "name", "name_key", "cluster_id", "cluster_size", "variants")


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "dish_menu_components",
    "dish_co_occurrence",
    "dish_name_fuzzy_clusters",
)
