"""Per-host page template inference using equivalence classes (Arasu and Garcia-Molina, 2003).

1. A token's *occurrence vector* is its count on each of the host's pages. Vectors are compared by a
   sum of hashes, which is an ordinary aggregate, so no task has to hold all of a host's pages.
2. Frequent tokens with the same vector form a class: they were generated by the same part of the
   template. A tag with a constant count per page, such as a layout's cells, gets one token per position.
3. A class is valid if its tags appear in a consistent order and always inside the same slot of another
   class. Each page votes on validity, and the valid classes are nested from the root to form the template.
4. Text that the template does not account for fills its slots. The containers that hold most of that
   text, averaged over the host's pages, are the *main slots*.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.records import read_records
from tallymill.llm.columns import (
    exact_column,
    apply_text_kernel,
    iter_text_slices,
    utf8,
    with_struct_fields,
)
from tallymill.llm.markup import CLOSE, OPEN_CONTAINER, ROOT, TEXT, Page, kind
from tallymill.operators.joins import lookup_join
from tallymill.plans.snapshot import Snapshot

MAIN_CONTENT_SHARE = 0.6

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)"
_ROOT_SLOT = 0
_MIN_AGREEMENT = 0.8
# Below this many pages, a shared line of text could be a coincidence.
_MIN_PAGES_WITH_FIXED_TEXT = 5
_MAX_TAG_OCCURRENCES = 16
_REPEATED_RECORD_WEIGHT = 0.1
_SKELETON_SCHEMA = (
    "tokens array<bigint>, prose array<int>, different array<bigint>, counts array<int>"
)
_VOTE_SCHEMA = "host string, tags array<bigint>, slot bigint, token bigint, support bigint, pages bigint, share double"
_TEMPLATE_SCHEMA = (
    "classes array<struct<tags: array<bigint>, slot: bigint, depth: int>>,"
    " fixed_text array<bigint>, main_slots array<bigint>"
)


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def infer_templates(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    min_pages: int = 3,
    min_share: float = 0.1,
) -> DataFrame:
    """Infer templates from all pages, returning ``host, classes, fixed_text, main_slots`` for each host that has one.

    A class must appear on at least ``min_pages`` pages and ``min_share`` of its host's pages, which bounds
    a template's size by the host's average page size divided by ``min_share``. Each class holds its
    ordered tags, the parent tag it follows, and its depth. Pages without a host or HTML are ignored.
    """
    sources = pages.select(
        extract_host(exact_column(url)).alias("host"), utf8(html).alias("html")
    )
    sources = sources.where("host IS NOT NULL AND length(html) > 0").withColumn(
        "page", F.xxhash64("html")
    )
    skeletons = Snapshot(
        with_struct_fields(
            sources,
            apply_text_kernel(_extract_skeletons, _SKELETON_SCHEMA, F.col("html")),
        ).drop("html")
    )

    occurrence_vectors = (
        skeletons.df.selectExpr(
            "host", "page", "inline(arrays_zip(different, counts)) AS (token, n)"
        )
        .groupBy("host", "token")
        .agg(
            F.expr("count(*) AS support"),
            F.expr(
                f"if(min(n) = max(n) AND max(n) <= {_MAX_TAG_OCCURRENCES}, max(n), 1) AS n_places"
            ),
            F.expr("sum(shiftright(xxhash64(page, n), 32)) AS by_count"),
            F.expr("sum(shiftright(xxhash64(page, 1), 32)) AS by_presence"),
        )
        .where(f"support >= {min_pages}")
        .withColumn(
            "name", F.expr("xxhash64(support, if(n_places > 1, by_presence, by_count))")
        )
    )
    classes = Snapshot(
        lookup_join(
            occurrence_vectors,
            skeletons.df.groupBy("host").count(),
            "host",
            skewed_like=skeletons.df,
        )
        .where(f"support >= {min_share} * count")
        .groupBy("host")
        .agg(
            F.expr(
                "to_json(collect_list(array(token, name, support, n_places))) AS members"
            )
        )
    )
    valid = (
        lookup_join(skeletons.df.select("host", "tokens", "prose"), classes, "host")
        .mapInArrow(_count_layout_votes, _VOTE_SCHEMA)
        .groupBy("host", "tags", "slot", "token", "support")
        .agg(F.expr("sum(pages) AS pages"), F.expr("sum(share) / sum(pages) AS share"))
        .where(f"pages >= {_MIN_AGREEMENT} * support")
        .groupBy("host")
        .agg(F.expr("collect_list(struct(tags, slot, token, share)) AS valid"))
        .join(classes.df.hint("merge"), "host")
    )
    template_trees = with_struct_fields(
        valid,
        apply_text_kernel(
            _build_template_trees, _TEMPLATE_SCHEMA, F.col("members"), F.col("valid")
        ),
    )
    templates = Snapshot(template_trees.drop("members", "valid"))
    for snapshot in skeletons, classes:
        snapshot.discard()
    return templates.df


def positional_token(tag: int, position: int, n_occurrences: int) -> int:
    """Return the token for one of a tag's ``n_occurrences`` on a page, or the tag itself if it occurs once."""
    return tag ^ position << 2 ^ (n_occurrences - 1) << 32


def find_class_layouts(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> dict[int, tuple[tuple[int, ...], int, int]]:
    """Return ``(tags, slot, n_repeats)`` for each class that is ordered and nested on one page.

    A class is ordered if its tags always repeat in the same order. It is nested if all its occurrences
    follow the same tag of the enclosing class and contain no other tag of that class.
    """
    tags = [
        (token, class_by_token[token])
        for token in tokens
        if token in class_by_token and kind(token) != TEXT
    ]
    sequences = defaultdict(list)
    for token, class_id in tags:
        sequences[class_id].append(token)
    tag_orders = {
        class_id: tuple(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    n_repeats = {
        class_id: len(sequences[class_id]) // len(order)
        for class_id, order in tag_orders.items()
    }
    invalid_classes = {
        class_id
        for class_id, order in tag_orders.items()
        if tuple(sequences[class_id]) != order * n_repeats[class_id]
    }
    while True:
        tag_orders = {
            class_id: order
            for class_id, order in tag_orders.items()
            if class_id not in invalid_classes
        }
        slots, invalid_classes = _find_slots(
            [tag for tag in tags if tag[1] in tag_orders], tag_orders
        )
        if not invalid_classes:
            return {
                class_id: (order, slots[class_id], n_repeats[class_id])
                for class_id, order in tag_orders.items()
            }


def _find_slots(
    tags: Sequence[tuple[int, int]], tag_orders: Mapping[int, tuple]
) -> tuple[dict[int, int], set[int]]:
    """Return the slot of each class, and the classes that interleave with another or appear in multiple slots."""
    slots = {}
    invalid_classes = set()
    stack = [(None, _ROOT_SLOT)]
    for token, class_id in tags:
        if class_id in invalid_classes:
            continue
        if token != tag_orders[class_id][0]:
            while (inner_class_id := stack.pop()[0]) != class_id:
                invalid_classes.add(inner_class_id)
        elif slots.setdefault(class_id, stack[-1][1]) != stack[-1][1]:
            invalid_classes.add(class_id)
            continue
        if token != tag_orders[class_id][-1]:
            stack.append((class_id, token))
    return slots, invalid_classes


def _extract_skeletons(sources: list[bytes]) -> Sequence:
    rows = []
    for source in sources:
        page = Page(source.decode(errors="replace"))
        prose_lengths = [0] * len(page.tokens)
        token_counts = Counter(page.tokens)
        for block in page.blocks:
            prose_lengths[block.place] = block.prose
        rows.append(
            (
                page.tokens,
                prose_lengths,
                list(token_counts),
                list(token_counts.values()),
            )
        )
    return list(zip(*rows))


def _parse_class_members(members: str) -> tuple[dict[int, int], dict[int, int]]:
    """Parse a host's ``members`` JSON into the class of each frequent token and the page count of each class."""
    class_by_token, support_by_class = {}, {}
    for token, class_id, support, n_occurrences in json.loads(members):
        member_tokens = (
            [token]
            if kind(token) == TEXT
            else [
                positional_token(token, i, n_occurrences) for i in range(n_occurrences)
            ]
        )
        class_by_token |= dict.fromkeys(member_tokens, class_id)
        support_by_class[class_id] = support
    return class_by_token, support_by_class


def _to_positional_tokens(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> list[int]:
    token_counts = Counter(tokens)
    positions = {
        tag: itertools.count()
        for tag, n in token_counts.items()
        if n > 1 and positional_token(tag, 0, n) in class_by_token
    }
    return [
        (
            positional_token(token, next(positions[token]), token_counts[token])
            if token in positions
            else token
        )
        for token in tokens
    ]


def _count_layout_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages with each layout of a class, and sum the text shares of its containers."""
    for batch in batches:
        page_counts, share_sums, classes_by_host = Counter(), Counter(), {}
        for host, tokens, prose_lengths, members in read_records(
            batch[row_slice] for row_slice in iter_text_slices(batch.column("tokens"))
        ):
            if host not in classes_by_host:
                classes_by_host[host] = _parse_class_members(members)
            class_by_token, support_by_class = classes_by_host[host]
            tokens = _to_positional_tokens(tokens, class_by_token)
            layouts = find_class_layouts(tokens, class_by_token)
            share_by_token = _compute_slot_shares(
                tokens, prose_lengths, class_by_token, layouts
            )
            for class_id, (tags, slot, n_repeats) in layouts.items():
                for token in {
                    tags[0],
                    *[tag for tag in tags if kind(tag) == OPEN_CONTAINER],
                }:
                    vote_key = host, tags, slot, token, support_by_class[class_id]
                    page_counts[vote_key] += 1
                    share_sums[vote_key] += (
                        share_by_token.get(token, 0.0) if n_repeats == 1 else 0.0
                    )
        if page_counts:
            columns = zip(
                *[
                    (*vote_key, n, share_sums[vote_key])
                    for vote_key, n in page_counts.items()
                ]
            )
            yield pa.record_batch(
                dict(
                    zip(
                        ["host", "tags", "slot", "token", "support", "pages", "share"],
                        columns,
                    )
                )
            )


def _compute_slot_shares(
    tokens: Sequence[int],
    prose_lengths: Sequence[int],
    class_by_token: Mapping,
    layouts: Mapping,
) -> dict[int, float]:
    """Return each element's share of a page's slot text. Repeated records, such as comments, are down-weighted."""
    record_start_tags = {
        tags[0]
        for tags, _, n_repeats in layouts.values()
        if n_repeats > 1 and OPEN_CONTAINER in map(kind, tags[:-2])
    }
    weighted_lengths, stack, total, weight = {}, [], 0.0, 1.0
    for token, n_characters in zip(tokens, prose_lengths):
        if (token_kind := kind(token)) == TEXT:
            total += weight * n_characters * (class_by_token.get(token) not in layouts)
        elif token_kind == CLOSE:
            open_tag, total_at_open, weight = stack.pop()
            weighted_lengths[open_tag] = total - total_at_open
        else:
            stack.append((token, total, weight))
            weight = _REPEATED_RECORD_WEIGHT if token in record_start_tags else weight
    return {
        token: length / total for token, length in weighted_lengths.items() if length
    }


def _build_template_trees(members: list[str], valid: list[list[dict]]) -> Sequence:
    return list(zip(*map(_build_template_tree, members, valid)))


def _build_template_tree(
    members: str, valid: list[dict]
) -> tuple[list[dict], list[int], list[int]]:
    """Attach each valid class to its parent's slot, starting from the root. Classes with an invalid parent are dropped."""
    classes_by_slot = defaultdict(set)
    for vote in valid:
        classes_by_slot[vote["slot"]].add(tuple(vote["tags"]))
    classes = [
        {"tags": tags, "slot": _ROOT_SLOT, "depth": 0}
        for tags in classes_by_slot[_ROOT_SLOT]
        if tags[0] == ROOT
    ]
    for parent in classes:
        for slot in parent["tags"]:
            classes += [
                {"tags": tags, "slot": slot, "depth": parent["depth"] + 1}
                for tags in sorted(classes_by_slot[slot])
            ]

    class_by_token, support_by_class = _parse_class_members(members)
    tree_class_ids = {class_by_token[node["tags"][0]] for node in classes}
    frequent_class_ids = {
        class_id
        for class_id in tree_class_ids
        if support_by_class[class_id] >= _MIN_PAGES_WITH_FIXED_TEXT
    }
    fixed_text = [
        token
        for token, class_id in class_by_token.items()
        if kind(token) == TEXT and class_id in frequent_class_ids
    ]
    containers = [
        vote
        for vote in valid
        if kind(vote["token"]) == OPEN_CONTAINER
        and class_by_token[vote["token"]] in tree_class_ids
    ]
    return (
        classes,
        sorted(fixed_text),
        sorted(
            vote["token"] for vote in containers if vote["share"] >= MAIN_CONTENT_SHARE
        ),
    )
