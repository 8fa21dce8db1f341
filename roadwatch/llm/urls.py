"""URL filter: a weighted vocabulary searched with one Aho-Corasick automaton.

Every term of the vocabulary has a weight.  Terms count once per URL and only
as whole words, that is with no letter or digit on either side.  A strict term
alone reaches the limit, soft terms do so together, so two different ones are
needed.  Rules for hosts and paths are looked at first and win.

The whole URL is searched, with its query and fragment, after percent signs
are decoded.  A null URL, or one without ``://``, has an empty host and path and
fits no rule; its terms alone decide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that condemn a URL on their own.
STRICT = """
adult bdsm betting camgirls casino erotic escort fetish gambling hardcore hentai jackpot malware milf nsfw nude
phishing poker porn porno roulette sex slots spam viagra warez webcamsex xxx
""".split()
#: Terms that do so only together with another one.
SOFT = """
ads affiliate bet bets bonus buy cams cheap click coupon crack cracked dating deal discount earn farm free hack
hot keygen loan loans lottery money offer payday pharma pharmacy pill pills popup prize promo replica sexy singles
sweepstakes torrent track tracker tracking weightloss win winner
""".split()
VOCABULARY = {term: 2 for term in STRICT} | {term: 1 for term in SOFT}
LIMIT = 2


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, a slash and the beginning of a path."""

    site: str
    allow: bool


def host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose
    path begins the URL's, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.site)):
        domain, _, start = rule.site.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits = F.when(inside & path.startswith("/" + start), rule.site).otherwise(fits)
    return fits


def weight(address: Column, vocabulary: Mapping[str, int] = VOCABULARY) -> Column:
    """The summed weight of the distinct vocabulary terms in an address,
    wherever they are in it."""
    terms = dict(vocabulary)

    @F.arrow_udf("int")
    def weighed(addresses: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def total(text: str) -> int:
            found = set()
            for last, term in automaton.iter(text) if terms else ():
                first = last - len(term) + 1
                if not (text[first - 1 : first].isalnum() or text[last + 1 : last + 2].isalnum()):
                    found.add(term)
            return sum(terms[term] for term in found)

        return pa.array([total(unquote(one.as_py() or "").lower()) for one in addresses], pa.int32())

    return weighed(address)


def verdict(rules: Sequence[Rule], rule: Column, weight: Column) -> Column:
    """``allow`` or ``block``: the rule's, or by weight where none fits."""
    allowed = [one.site for one in rules if one.allow]
    by_rule = F.when(rule.isin(allowed), "allow").otherwise("block")
    return F.when(rule.isNotNull(), by_rule).when(weight >= LIMIT, "block").otherwise("allow")
