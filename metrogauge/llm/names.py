"""Detect person names among capitalised words, using local context and corpus statistics.

A single fixed regex matches all capitalised words. Adjacent words form a *run*, of any length. Runs
are classified as person names, and each name is assigned a kind, using joins and per-text windows.
Runtime is therefore linear in the names per text, and a name's kind is consistent across the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import fits_in_broadcast, skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

# Frequent given names in Latin, Cyrillic and Greek script that are not also common words.
FEMININE_NAMES = tuple(
    """Alice Amanda Anna Barbara Brigitte Camille Carmen Catherine Chloé Claire Claudia Elena
    Elizabeth Emily Emma Fatima Giulia Hannah Helga Isabel Jane Jennifer Jessica Julia Karen Laura
    Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah
    Sofia Sophie Susan Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη
    Βασιλική Ελένη Μαρία Σοφία""".split()
)
MASCULINE_NAMES = tuple(
    """Ahmed Andrew Antonio Brian Carlos Charles Christopher Daniel David Diego Edward François
    George Giovanni Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel
    Matthew Michael Miguel Mohammed Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan
    Steven Thomas William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай
    Сергей Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος""".split()
)
# Words that often appear capitalised next to a name without being part of it.
NAME_STOPWORDS = tuple(
    """after all also an and are as ask at before but by call chancellor contact dear did does for
    from had has he hello her here hi his how however if in is it meet minister my no not of on or
    our please president professor said senator she so tell thanks that the their then there they
    this to today was we were what when where while who why with yesterday you your monday tuesday
    wednesday thursday friday saturday sunday das dem den ein eine mit und avec et les pour un une
    con las los para por una""".split()
)
# Common words in names of people, places and institutions. More are inferred from the corpus.
COMMON_WORDS = tuple(
    """airport april art august avenue baker bank bay bill black bridge brown bush center centre
    church city college commons company cook corporation council county court creative department
    east faith foundation frank general grace grant great green group hall hill hope hospital hotel
    house inc institute international island july june king kingdom lake licence license long ltd
    march mark may museum national new north office park party policy price public republic reserved
    rights river road rose saint san santa school sea service society south square state states
    station stone street terms union united university valley version wall west white will wood
    world young""".split()
)

_FEMININE_TITLE = (
    r"(?:Mrs|MRS|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Srta|[Гг]-жа)\.? "
)
_MASCULINE_TITLE = r"(?:Mr|MR|Sir|Herr|Monsieur|Señor|Sr|[Гг]-н)\.? "
_TITLE = rf"(?:{_FEMININE_TITLE}|{_MASCULINE_TITLE}|(?:Dr|Prof|Mx)\.? )"
# Initials and particles, which may appear between the words of a name.
_INITIALS_OR_PARTICLES = (
    r"(?:\p{Lu}\. ?|(?:al|bin|da|de|del|den|der|di|dos|du|la|van|von)[ -]){0,3}+"
)
_LOWERCASE_WORD = r"(?<!\S)\p{Ll}++(?=[,.;:!?]?(?!\S))"
# A longer run without a title or a listed given name is treated as a heading or an institution.
_MAX_UNKNOWN_WORDS = 4

NAME_WORD = (
    rf"(?=\p{{Lu}})(?!{_TITLE})\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{Lu}}\p{{Ll}}\p{{M}}]++"
)


def _isin_ignore_case(words: Sequence[str], value: Column | str = "value") -> Column:
    return F.lower(value).isin([word.lower() for word in words])


@dataclass(frozen=True)
class NameDetector:
    """Rule-based person name detector, configured with word lists.

    A run is a person name if it follows a title, from a listed given name onwards, or if it is a
    short run in body text with no *ordinary* word: a listed common word, or one that is lowercase
    in the corpus at least as often as capitalised. Two adjacent known names match in any text. Once
    a name is detected in a text, each of its parts also matches there on its own or in uppercase,
    except for an ordinary word at the start of a sentence.
    """

    feminine: Sequence[str] = FEMININE_NAMES
    masculine: Sequence[str] = MASCULINE_NAMES
    bystanders: Sequence[str] = NAME_STOPWORDS
    everyday: Sequence[str] = COMMON_WORDS

    def __post_init__(self):
        if not all(name.isalpha() for name in self._given()):
            raise ValueError("a listed name must be a single word of letters")

    def _given(self) -> list[str]:
        return [*self.feminine, *self.masculine]

    def run_pattern(self) -> str:
        """Return a prefilter regex that matches every text containing a person name."""
        given_names = "|".join([*self._given(), *map(str.upper, self._given()), "(?!)"])
        pair = rf"{NAME_WORD}(?:(?:-| {_INITIALS_OR_PARTICLES}){NAME_WORD}|, (?:{given_names}))"
        return rf"(?=[\p{{Lu}}г])(?:{_TITLE}{_INITIALS_OR_PARTICLES}{NAME_WORD}|{pair})"

    def _bond(self, left_column: str, gap_column: str, right_column: str) -> Column:
        """Return the separator type linking two adjacent mentions, or null if they are unlinked."""
        word_checks = (
            F.col(column).rlike(rf"\A{NAME_WORD}\z")
            & ~_isin_ignore_case(self.bystanders, column)
            for column in (left_column, right_column)
        )
        link_type = (
            F.when(F.col(gap_column) == " ", "space")
            .when(F.col(gap_column) == "-", "hyphen")
            .when(
                (F.col(gap_column) == ", ")
                & _isin_ignore_case(self._given(), right_column),
                "comma",
            )
            .when(F.col(gap_column).rlike(r"\A (?:\p{Lu}\. ?){1,3}+\z"), "space")
            .when(
                F.col(gap_column).rlike(rf"\A {_INITIALS_OR_PARTICLES}\z"), "particle"
            )
        )
        return F.when(
            link_type.isNotNull() & next(word_checks) & next(word_checks), link_type
        )

    def setting(self) -> Column:
        """Build a struct of context features for a ``mention`` from adjacent mentions and gaps."""
        left_context = F.right("gap_before", F.lit(40))

        def follows_title(title: str) -> Column:
            return left_context.rlike(
                rf"(?<!\p{{L}}){title}{_TITLE}*+{_INITIALS_OR_PARTICLES}\z"
            )

        gender = (
            F.when(follows_title(_FEMININE_TITLE), 1)
            .when(follows_title(_MASCULINE_TITLE), -1)
            .otherwise(0)
        )
        is_first = F.isnull("previous")
        is_last = F.isnull("following")
        starts_text = is_first & F.col("gap_before").rlike(r"\A[^\p{L}\n]*+\z")
        ends_text = is_last & F.col("gap_after").rlike(r"\A[^\p{L}]*+\z")
        starts_line = starts_text | left_context.rlike(r"\n[^\p{L}\n]*+\z")
        ends_line = ends_text | F.col("gap_after").rlike(r"\A[^\p{L}\n]*+\n")
        fields = {
            "bond": self._bond("previous", "gap_before", "mention"),
            "next_bond": self._bond("mention", "gap_after", "following"),
            "title": F.when(follows_title(_TITLE), gender),
            "opens_sentence": starts_line | left_context.rlike(r"[.!?][^\p{L}]*+\z"),
            "opens_line": starts_line,
            "ends_line": ends_line,
            "opens_text": starts_text,
            "ends_text": ends_text,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def _candidates(self, words: DataFrame) -> DataFrame:
        """Return the words of runs that may be person names, with the supporting signals."""
        text_window = Window.partitionBy("number").orderBy("place")
        run_window = Window.partitionBy("number", "run")
        ordered_run_window = run_window.orderBy("place")
        # A given name after a comma joins the preceding surname only if no linked word follows it.
        starts_run = F.expr("bond is null or bond = 'comma' and next_bond is not null")
        is_given_name = _isin_ignore_case(self._given()) & F.col("next_bond").isin(
            "space", "particle", "hyphen"
        )
        spans_line = F.bool_or("opens_line").over(run_window) & F.bool_or(
            "ends_line"
        ).over(run_window)
        spans_text = F.bool_or("opens_text").over(run_window) & F.bool_or(
            "ends_text"
        ).over(run_window)
        is_name_like = (
            (F.count("*").over(run_window) <= _MAX_UNKNOWN_WORDS)
            & F.bool_or(F.col("bond").isin("space", "comma") & ~starts_run).over(
                run_window
            )
            & (F.min("value").over(run_window) != F.max("value").over(run_window))
            & (
                (~F.bool_or("shouted").over(run_window) & (spans_text | ~spans_line))
                | F.col("inverted")
            )
        )
        signals = {
            "gender": F.first("title").over(ordered_run_window),
            "anchor": F.first(
                F.when(is_given_name, F.col("place")), ignorenulls=True
            ).over(ordered_run_window),
            "shaped": is_name_like.eqNullSafe(True),
        }
        return (
            words.filter("coalesce(bond, next_bond) is not null or title is not null")
            .withColumn("run", F.count_if(starts_run).over(text_window))
            .withColumn("shouted", F.expr("mention = upper(mention)"))
            .withColumn(
                "inverted",
                F.bool_or((F.col("bond") == "comma") & ~starts_run).over(run_window),
            )
            .withColumns(signals)
            .filter("gender is not null or anchor is not null or shaped")
        )

    def _ordinary(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Flag each ``value`` as ``ordinary`` using the word lists and its lowercase frequency."""
        capitalised_counts = stage_to_parquet(
            candidates.groupBy("value").agg(F.count("*").alias("capitals"))
        )
        lowercase_words = texts.select(
            F.explode(F.regexp_extract_all(texts[0], F.lit(_LOWERCASE_WORD), 0)).alias(
                "value"
            )
        )
        if fits_in_broadcast(capitalised_counts):
            lowercase_words = lowercase_words.join(
                F.broadcast(capitalised_counts), "value", "left_semi"
            )
        counts = capitalised_counts.join(
            lowercase_words.groupBy("value").count().hint("merge"), "value", "left"
        )
        is_listed = _isin_ignore_case([*self.everyday, *self.bystanders])
        is_common_word = is_listed | F.expr("coalesce(count, 0) >= capitals")
        return stage_to_parquet(
            counts.select("value", is_common_word.alias("ordinary"))
        )

    def _people(self, candidates: DataFrame) -> DataFrame:
        """Filter candidates to person names; ``leads`` flags the start of a multi-word name."""
        run_window = Window.partitionBy("number", "run")
        is_noise = F.expr("shouted and ordinary")
        has_false_anchor = F.bool_or(is_noise & F.expr("place <=> anchor")).over(
            run_window
        )
        has_title_or_anchor = F.isnotnull("gender") | (
            F.isnotnull("anchor") & ~has_false_anchor
        )
        is_inferred_name = (
            F.expr("shaped and not ordinary")
            & (F.count_if(~F.col("ordinary")).over(run_window) > 1)
            & ~F.bool_or(F.expr("ordinary and not opens_sentence")).over(run_window)
            # A sentence's first word is always capitalised, so rely on a known given name instead.
            & ~(
                F.expr("opens_sentence and not inverted")
                & F.max("anchor").over(run_window).isNotNull()
            )
        )
        name_words = candidates.withColumn(
            "named", (has_title_or_anchor & ~is_noise) | is_inferred_name
        ).filter("named")
        is_first_word = F.col("place") == F.min("place").over(run_window)
        return name_words.withColumn(
            "leads", is_first_word & F.col("next_bond").isin("space", "particle")
        )

    def name_mentions(self, words: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``words`` that are part of a person name, each with its ``kind``.

        Args:
            words: Rows with the text ``number``, ``place``, ``mention``, ``value`` and ``setting``.
            texts: A single-column DataFrame of all texts in the corpus.
        """
        columns = ["number", "place", "mention", "value"]
        words = words.select(*columns, "setting.*")
        candidates = stage_to_parquet(self._candidates(words))
        if not size_of(candidates).rows:
            return candidates.select(*columns, F.lit("surname").alias("kind"))
        flagged_candidates = skew_safe_join(
            candidates, self._ordinary(candidates, texts), "value"
        )
        name_words = stage_to_parquet(self._people(flagged_candidates))

        gender_score = F.nullifzero(F.sum(F.when(F.col("leads"), F.col("gender"))))
        is_feminine = F.coalesce(gender_score > 0, F.col("value").rlike(r"[aаяαη]\z"))
        given_name_kind = F.when(is_feminine, "feminine_name").otherwise(
            "masculine_name"
        )
        is_usually_first = 2 * F.count_if("leads") >= F.count_if(
            F.expr("leads or title is null")
        )
        kind = F.when(F.bool_or("leads") & is_usually_first, given_name_kind).otherwise(
            "surname"
        )
        name_kinds = stage_to_parquet(
            name_words.groupBy("value", "ordinary").agg(kind.alias("kind"))
        )

        text_window = Window.partitionBy("number").orderBy("place")
        has_adjacent_name = (
            F.isnotnull("bond")
            & (F.lag("place").over(text_window) == F.col("place") - 1)
        ) | (
            F.isnotnull("next_bond")
            & (F.lead("place").over(text_window) == F.col("place") + 1)
        )
        matched_words = (
            skew_safe_join(words, name_kinds, "value")
            .join(
                name_words.select("number", "place", "named"),
                ["number", "place"],
                "left",
            )
            .withColumn("named", (F.col("named") | has_adjacent_name).eqNullSafe(True))
        )
        # Treat a listed given name as a surname when it ends a name, as in "Mrs. James".
        ends_name = F.expr(
            "coalesce(next_bond, 'comma') = 'comma'"
            " and (title is not null or coalesce(bond, '') in ('space', 'particle'))"
        )
        used_as_surname = F.when(F.col("named"), ends_name)
        word_window = Window.partitionBy("number", "value")
        kind = (
            F.when(~_isin_ignore_case(self._given()), F.col("kind"))
            .when(
                F.coalesce(
                    used_as_surname, F.bool_and(used_as_surname).over(word_window)
                ),
                "surname",
            )
            .when(_isin_ignore_case(self.feminine), "feminine_name")
            .otherwise("masculine_name")
        )
        matches_detected_name = F.bool_or("named").over(word_window) & ~F.expr(
            "ordinary and opens_sentence"
        )
        classified_words = matched_words.withColumns(
            {"kind": kind, "named": F.col("named") | matches_detected_name}
        )
        return classified_words.filter("named").select(*columns, "kind")
