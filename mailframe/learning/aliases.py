"""Entity resolution: merge the email addresses of one person into a single identity.

Different people can share a name, so a match requires additional signals whose weights sum to a threshold:

- Each shared correspondent, weighted by the inverse of that correspondent's contact count. Ignored if the local
  part suggests a different person, as when several people send under one name.
- The same local part at another domain, down-weighted by the number of addresses that share it. A local part
  that only spells out the name is redundant with the name match and is never sufficient alone.
- The same mailbox after stripping a +tag, regardless of name.

The first two are down-weighted by the number of addresses with that name, and do not apply to role accounts such
as "Customer Service". Each signal is a blocking key. An address is paired only with the smallest person_id that
has the same key, avoiding an all-pairs comparison. Identities are the connected components of the pairs that meet
the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    exists,
    expr,
    forall,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    translate,
    when,
)

from mailframe.functions.names import derived_name, name_quality_score
from mailframe.functions.text import words
from mailframe.graph.components import connected_components
from mailframe.graph.network import Graph
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.sources.scratch import materialize

# Two same-name addresses match on one shared correspondent with this many contacts, or ten with ten times as many.
MAX_CLOSE_CONTACTS = 150
# Weight of a local part that only spells out the name, as a fraction of the match threshold.
COMMON_SPELLING_WEIGHT = 0.6
# Words that indicate a role account rather than a person.
ROLE_ACCOUNT_WORDS = """
    account accounts admin alerts billing customer department desk help helpdesk info mailer marketing newsletter
    noreply notifications office postmaster reply sales service services support system team
""".split()
# Honorifics, ignored in display names because they don't distinguish people.
TITLES = ("mr", "mrs", "ms", "dr", "prof")


def link_aliases(
    persons: DataFrame, edges: DataFrame, max_close_contacts: int = MAX_CLOSE_CONTACTS
) -> DataFrame:
    """Return each person with identity_id (the identity's smallest person_id), identity_size and `evidence`.

    `edges` is the undirected contact network. `evidence` lists the signals that matched the address to
    another (correspondent, mailbox or spelling); it is empty for an unmatched address.
    """
    signals = materialize(
        _build_match_signals(
            persons, Graph(edges.select("src", "dst")), max_close_contacts
        )
    )
    anchors = signals.groupBy("sign", "key").agg(
        F.min("person_id").alias("anchor"), count("*").alias("holders")
    )
    candidate_pairs = join_dimension(
        signals, anchors.filter("holders > 1"), ["sign", "key"]
    ).filter("person_id != anchor")
    matches = materialize(
        candidate_pairs.groupBy(
            col("person_id").alias("src"), col("anchor").alias("dst")
        )
        .agg(
            expr("sum(weight / IF(sign = 'spelling', holders - 1, 1)) AS weight"),
            expr("collect_set(sign) signs"),
        )
        .filter("round(weight, 9) >= 1")
    )
    identities = connected_components(matches)
    evidence = (
        matches.selectExpr(
            "explode(array(src, dst)) AS person_id", "explode(signs) AS sign"
        )
        .groupBy("person_id")
        .agg(array_join(sort_array(collect_set("sign")), ",").alias("evidence"))
    )
    merged = identities.withColumnRenamed("node", "person_id").join(
        evidence, "person_id"
    )
    return persons.join(merged, "person_id", "left").selectExpr(
        "person_id",
        "email",
        "display_name",
        "coalesce(component_id, person_id) AS identity_id",
        "coalesce(component_size, 1) AS identity_size",
        "coalesce(evidence, '') AS evidence",
    )


def _build_match_signals(
    persons: DataFrame, graph: Graph, max_close_contacts: int
) -> DataFrame:
    """Return (person_id, sign, key, weight) for every match signal. The match threshold is a total weight of 1."""
    features = materialize(_extract_address_features(persons))
    shared_names = (
        features.groupBy("name")
        .count()
        .filter("count > 1")
        .selectExpr("name", "1 / log2(count) AS rarity")
    )
    candidates = materialize(join_dimension(features, shared_names, "name"))
    name_consistent = candidates.filter("fits_name").selectExpr(
        "person_id AS dst", "name", "rarity"
    )
    contacts = join_dimension(
        graph.send(graph.degrees()),
        name_consistent,
        "dst",
        hot=SkewedKeys(graph.edges, "dst"),
    )
    spelling_weight = f"rarity * IF(spells_name, {COMMON_SPELLING_WEIGHT}, 1)"
    correspondent_weight = f"rarity * {max_close_contacts} / degree"
    return (
        features.selectExpr(
            "person_id", "'mailbox' AS sign", "mailbox AS key", "1D AS weight"
        )
        .union(
            candidates.selectExpr(
                "person_id",
                "'spelling'",
                "concat(name, '/', nullif(spelling, ''))",
                spelling_weight,
            )
        )
        .union(
            contacts.selectExpr(
                "dst", "'correspondent'", "concat(name, '/', src)", correspondent_weight
            )
        )
        .dropna(subset="key")
    )


def _extract_address_features(persons: DataFrame) -> DataFrame:
    """Return each address's mailbox, spelling (normalized local part), name, `spells_name` and `fits_name`.

    `name` is the sorted name tokens without initials or titles; it is null for role accounts or if fewer than two
    tokens remain. `spells_name` is true if the local part contains every token. `fits_name` is true if it contains
    any token, or is an opaque ID such as u1042.
    """
    raw_name = when(
        name_quality_score(col("display_name")) > 0, col("display_name")
    ).otherwise(derived_name("email"))
    name_tokens = F.filter(
        words(raw_name), lambda word: ~word.rlike(r"\A\p{Ll}\z") & ~word.isin(*TITLES)
    )
    spelling = col("spelling")
    is_personal = (size("parts") > 1) & ~exists(
        "parts", lambda word: word.isin(ROLE_ACCOUNT_WORDS)
    )
    return (
        persons.withColumns(
            {
                "parts": name_tokens,
                "mailbox": regexp_replace("email", r"\A([^@+]++)\+[^@]*+@", "$1@"),
            }
        )
        .withColumn(
            "spelling", translate(substring_index("mailbox", "@", 1), "._-", "")
        )
        .select(
            "person_id",
            "mailbox",
            "spelling",
            when(is_personal, array_join(sort_array("parts"), " ")).alias("name"),
            forall("parts", lambda word: spelling.contains(word)).alias("spells_name"),
            (
                exists("parts", lambda word: spelling.contains(word))
                | ~spelling.rlike(r"\p{L}{4}")
            ).alias("fits_name"),
        )
    )
