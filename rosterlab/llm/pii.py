"""Personal data in texts, found with rules that vote.

Strict patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers; these spans always count. Looser patterns propose
more: masked addresses, local phone numbers, names and identity numbers. They
are right only sometimes, and nobody has labelled them. So several weak
labelers (pattern, gazetteer, context for, context against) vote on every
candidate. Expectation-maximisation over the counts of vote patterns estimates
how reliable each labeler is, and thereby how likely each pattern is personal
data. These likelihoods train a naive Bayes classifier on the candidates'
shape and surroundings, which decides about the loose ones.

All work on texts uses Spark SQL functions. The driver only sees counts of vote
patterns and of feature buckets, whose number does not depend on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.llm.expressions import bind
from rosterlab.llm.spans import SPANS, apart_from, count_kind, find_spans, joined, of_kind, replace_spans
from rosterlab.plans.workspace import materialize, run_folder

KINDS = ["email", "ip", "card", "phone"]
LOOSE_KINDS = ["email", "card", "phone", "person", "identity"]
#: Loose candidates count from this probability on.
MIN_PROBABILITY = 0.9
CONTEXT = 30
BUCKETS = 64
FEATURES = 7

# The repetitions never give back characters (++). Java then needs no stack for
# long matches, and the look-behinds keep it from retrying inside a long run.
_LOCAL = "A-Za-z0-9._%+-"
_EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"

#: Common given names of the countries whose languages the corpora use. They
#: are evidence for a name; other names are found, too.
GIVEN_NAMES = (
    "Alexander Alice Amanda Amy Andrea Andrew Anna Anne Anthony Barbara Benjamin Brian Charles Charlotte Christopher Daniel David "
    "Deborah Donald Edward Elizabeth Emily Emma Eric George Grace Hannah Helen Henry Jack Jacob James Jane Jason Jennifer Jessica John "
    "Jonathan Joseph Joshua Karen Kevin Laura Linda Lisa Margaret Mark Mary Matthew Michael Michelle Nancy Nicholas Olivia Patricia "
    "Patrick Paul Peter Rachel Rebecca Richard Robert Ryan Samuel Sandra Sarah Sophie Stephen Steven Susan Thomas Timothy William "
    "Andreas Anja Bernd Birgit Christian Claudia Dieter Florian Frank Franz Friedrich Fritz Gabriele Hans Heike Heinz Helmut Ingrid "
    "Jan Johannes Jürgen Julia Karl Katharina Klaus Lukas Manfred Markus Martin Monika Petra Sabine Sebastian Stefan Stefanie Susanne "
    "Tobias Ursula Uwe Werner Wolfgang "
    "Antoine Aurélie Bernard Camille Catherine Céline Chloé Claire Élodie Émilie François Françoise Frédéric Gérard Guillaume Hélène "
    "Isabelle Jacques Jean Julien Laurent Léa Louis Lucie Marie Mathieu Michel Monique Nathalie Nicolas Philippe Pierre René Sylvie "
    "Thierry Valérie "
    "Alejandro Álvaro Ana Antonio Beatriz Carlos Carmen Cristina Diego Elena Fernando Francisco Isabel Javier Jesús Joaquín Jorge José "
    "Juan Lucia Lucía Luis Manuel Maria María Miguel Pablo Pedro Pilar Rafael Ramón Raúl Rosa Sergio Sofía Teresa"
).split()
#: Endings that real addresses have; others are often file or variable names.
ENDINGS = ["com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info"]
#: Words that announce personal data, and words that announce other numbers.
ANNOUNCE = ["call", "phone", "tel", "mobile", "fax", "mail", "contact", "card", "visa", "mastercard", "ssn", "name", "mr", "mrs", "ms", "dr",
            "herr", "frau", "monsieur", "madame", "señor", "señora", "telefon", "anruf", "karte", "téléphone", "carte", "teléfono", "tarjeta", "correo"]
DENY = ["version", "order", "isbn", "invoice", "serial", "page", "chapter", "figure", "build", "article"]

_NAMES = rf"(?:{'|'.join(GIVEN_NAMES)})(?!\p{{L}})"
_TITLES = r"(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)(?!\p{L})"
_WORD = r"\p{Lu}[\p{Ll}\p{M}]{1,20}+(?:-\p{Lu}[\p{Ll}\p{M}]{1,20}+)?+"
_SURNAME = rf"(?:(?:van|von|der|den|de|del|la|du|le) ){{0,3}}+(?:Mc|Mac|[OD]['’])?{_WORD}(?!\p{{L}})"
#: Local numbers as written in America, France, Spain, and Germany or Britain.
_LOCAL_PHONES = [
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"0[1-9](?:[ .-][0-9]{2}){4}",
    r"[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3})|9[0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}",
    r"(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,6}){0,2}",
]
_LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}+ ?(?:[\[(](?:dot|DOT)[\])]|\.) ?[A-Za-z]{2,10}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{1,4}(?![\x20-]?[0-9])",
    "phone": rf"(?<![0-9+().-])(?:{'|'.join(_LOCAL_PHONES)})(?![0-9])",
    # A name starts neither with a title nor with a word before a given name.
    "person": rf"(?<![\p{{L}}\p{{N}}_])(?!{_TITLES})(?:{_NAMES}|(?!{_WORD} (?:{_NAMES}|{_TITLES})){_WORD})(?: {_SURNAME}){{1,2}}",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _if_digits(text: Column, spans: list[Column]) -> Column:
    """All of ``spans``, looked for only in texts with a digit."""
    every = F.concat(*spans)
    return F.when(text.rlike("[0-9]"), every).otherwise(F.array().cast(SPANS))


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind and then by start."""
    numbers = [
        F.filter(
            find_spans(text, "ip", _IP, text.rlike(r"[0-9]\.[0-9]"), context=CONTEXT),
            lambda s: s["value"].rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
        ),
        F.filter(
            find_spans(text, "card", _CARD, F.lit(True), context=CONTEXT),
            lambda s: F.call_function("luhn_check", _digits(s["value"])),
        ),
        F.filter(
            find_spans(text, "phone", _PHONE, text.contains("+"), context=CONTEXT),
            lambda s: F.length(_digits(s["value"])).between(8, 15),
        ),
    ]
    return F.concat(find_spans(text, "email", _EMAIL, text.contains("@"), context=CONTEXT), _if_digits(text, numbers))


def _loose_spans(text: Column) -> Column:
    # Capitalised words after others are much rarer and cheaper to find than names.
    possible = {
        "email": (text.contains("(") | text.contains("[")) & text.rlike(r"[\[(](?:at|AT)[\])]"),
        "person": text.rlike(r"\p{Lu}[\p{L}\p{M}'’-]* (?:\p{Ll}{2,3} ){0,3}\p{Lu}"),
    }
    found = {k: find_spans(text, k, _LOOSE[k], possible.get(k, F.lit(True)), context=CONTEXT) for k in LOOSE_KINDS}
    return F.concat(found["email"], found["person"], _if_digits(text, [found[k] for k in LOOSE_KINDS if k not in possible]))


def _any_word(text: Column, words: list[str]) -> Column:
    return text.rlike(rf"(?i)(?<!\w)(?:{'|'.join(words)})(?!\w)")


def _described(span: Column, strict: bool) -> Column:
    """A candidate's votes (0 none, 1 for, 2 against) and feature buckets."""

    def vote(yes: Column, no: Column) -> Column:
        return F.when(no, 2).when(yes, 1).otherwise(0)

    value, digits, kind = span["value"], _digits(span["value"]), span["kind"]
    same = digits.rlike(r"^([0-9])\1*$")
    known = value.rlike(rf"^{_NAMES}")
    # Known given names are far more often right than other capitalised words.
    group = F.when((kind == "person") & known, "known person").otherwise(kind)
    votes = [
        vote(F.lit(strict), same),
        vote(
            ((kind == "person") & known)
            | ((kind == "email") & value.rlike(rf"(?i)(?:{'|'.join(ENDINGS)})$"))
            | ((kind == "card") & digits.rlike("^[3-6]"))
            | (kind.isin("phone", "identity") & ~digits.rlike("^(?:000|555|666)")),
            ((kind == "person") & ~known)
            | ((kind == "identity") & digits.rlike("^(?:000|666|9)")) | ((kind == "ip") & value.rlike(r"^(?:0|127|255)\.")),
        ),
        vote(_any_word(span["before"], ANNOUNCE), F.lit(False)),
        vote(F.lit(False), _any_word(span["before"], DENY) | span["before"].rlike(r"[\w/#=]$")),
    ]
    features = [
        kind,
        F.length(value).cast("string"),
        F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a"),
        F.lower(F.regexp_extract(span["before"], r"(\w{1,20})\W{0,5}$", 1)),
        F.regexp_replace(F.right(span["before"], F.lit(1)), r"\w", "a"),
        F.regexp_replace(F.left(span["after"], F.lit(1)), r"\w", "a"),
        group,
    ]
    return F.struct(
        group.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.array(*votes).alias("votes"),
        F.array(*[F.pmod(F.xxhash64(f), F.lit(BUCKETS)).cast("int") + BUCKETS * i for i, f in enumerate(features)]).alias("features"),
    )


def label_model(counts: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability that a candidate with these votes is personal data.

    ``counts`` has (kind, votes, number). Expectation-maximisation of a model
    in which labelers err independently: how often each votes for, against or
    not at all, given the truth, and how often candidates of a kind are true.
    """
    chance = {}
    for kind, votes, _ in counts:
        chance[kind, votes] = (1 + 2 * votes.count(1)) / (2 + 2 * votes.count(1) + 2 * votes.count(2))
    if not counts:
        return chance
    labelers, kinds = range(len(counts[0][1])), {k for k, _, _ in counts}
    for _ in range(rounds):
        prior, table = {}, {}
        for kind in kinds:
            own = [(chance[k, v] * n, n) for k, v, n in counts if k == kind]
            prior[kind] = (1 + sum(p for p, _ in own)) / (2 + sum(n for _, n in own))
        for j in labelers:
            for truth in (0, 1):
                seen = [1.0, 1.0, 1.0]
                # Slight trust in every labeler names the classes.
                seen[1 if truth else 2] += 1.0
                for kind, votes, n in counts:
                    seen[votes[j]] += n * (chance[kind, votes] if truth else 1 - chance[kind, votes])
                table[j, truth] = [x / sum(seen) for x in seen]
        for kind, votes, _ in counts:
            odds = math.log(prior[kind] / (1 - prior[kind]))
            odds += sum(math.log(table[j, 1][votes[j]] / table[j, 0][votes[j]]) for j in labelers)
            chance[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Log-odds of every feature bucket, then those of a span by itself."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    seen = docs.select(
        F.explode(
            F.concat(
                F.transform(strict_spans(text), lambda s: _described(s, True)),
                F.transform(_loose_spans(text), lambda s: _described(s, False)),
            )
        ).alias("s")
    )
    seen = seen.groupBy("s.kind", "s.votes", "s.features").agg(F.count("*").alias("n"))
    seen = materialize(spark, seen, f"{run_folder(spark, 'personal-data')}/candidates")
    # At most kinds x 3 ** labelers rows, and FEATURES times BUCKETS below.
    counts = [(r.kind, tuple(r.votes), r.n) for r in seen.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()]
    chance = label_model(sorted(counts))
    if not chance:
        return [0.0] * (FEATURES * BUCKETS) + [-30.0]
    table = spark.createDataFrame([(k, list(v), p) for (k, v), p in chance.items()], "kind string, votes array<int>, p double")
    sums = (
        seen.join(F.broadcast(table), ["kind", "votes"])
        .select(F.explode("features").alias("feature"), (F.col("p") * F.col("n")).alias("yes"), ((1 - F.col("p")) * F.col("n")).alias("no"))
        .groupBy("feature")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .collect()
    )
    yes, no = (sum(r[c] for r in sums) / FEATURES for c in ("yes", "no"))
    weights = [0.0] * (FEATURES * BUCKETS)
    for r in sums:
        weights[r.feature] = math.log((r.yes + 0.5) / (yes + 1) * (no + 1) / (r.no + 0.5))
    return [*weights, math.log((yes + 1) / (no + 1))]


def _found(text: Column, model: list[float]) -> Column:
    """Strict spans, and the loose ones that the classifier accepts."""
    weights = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")
    least = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    def likely(w: Column, span: Column) -> Column:
        described = _described(span, False)
        return F.aggregate(described["features"], w[FEATURES * BUCKETS], lambda total, f: total + w[f]) >= least

    def both(strict: Column) -> Column:
        loose = bind(
            _loose_spans(text),
            lambda c: F.when(F.size(c) == 0, c).otherwise(
                bind(weights, lambda w: F.filter(apart_from(c, strict), lambda s: likely(w, s)))
            ),
        )
        return F.struct(strict.alias("strict"), loose.alias("loose"))

    return bind(strict_spans(text), both)


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    One row per input row: ``doc_id``, ``strict`` and ``loose``, arrays of
    (``kind``, ``start``, ``end``, ``value``, ``before``, ``after``). A NULL or
    empty text has no spans. Repeated rows and NULL identifiers are kept as
    they are; other columns are ignored.
    """
    model = train_span_classifier(docs.select(text_col), text_col)
    return docs.select(
        F.col(id_col).alias("doc_id"), _found(F.coalesce(F.col(text_col), F.lit("")), model).alias("found")
    ).select("doc_id", "found.strict", "found.loose")


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the strict spans, and all spans as text."""
    every = F.concat("strict", "loose")
    return found.select(
        "doc_id",
        *[count_kind(F.col("strict"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(F.col("strict")), 256).alias("base_sha256"),
        joined(F.concat(*[of_kind(every, k) for k in dict.fromkeys(KINDS + LOOSE_KINDS)])).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, other columns as is."""
    model = train_span_classifier(docs.select(text_col), text_col)
    text = F.col(text_col)
    return docs.withColumn(
        text_col,
        F.when(text.isNotNull(), bind(_found(text, model), lambda f: replace_spans(text, F.concat(f["strict"], f["loose"])))),
    )
