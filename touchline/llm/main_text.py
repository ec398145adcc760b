"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a regular expression without unions over the elements and texts of a
host's pages. It grows page by page: the page is aligned with the wrapper so far, and
where the two differ, what repeats side by side becomes a repeated group, what has no
partner an optional one, and texts that differ a slot. Texts that stay the same on
every page belong to the template, and the element that holds most of the slots' text
is where a page without article markup has its main text.

Every task infers wrappers from its own pages, so only wrappers are shuffled by host;
they are aligned with each other like pages. A host with a third of all pages costs
one small wrapper from each task.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.markup import Block, blocks
from touchline.llm.storage import stored
from touchline.llm.url_rules import host_of

# A text must be the same on all pages of a host, and on so many, to count as template.
TEMPLATE_PAGES = 10
# Wrappers that a task holds before it passes them on.
HELD_HOSTS = 5_000
# Groups into which a host's partial wrappers are dealt before they meet.
SALTS = 64

_DEPTH = 100
_TEXT, _LINKS = "#", "#a"
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption".split())


class Group:
    """An element or text of a wrapper, with the number of pages that have it.

    It is optional if some pages lack it. ``text`` is a text's checksum, or null for
    a slot. ``fullest`` marks the element with most text. ``blocks`` lists the text
    blocks of a page that it stands for.
    """

    __slots__ = ("label", "pages", "chars", "repeated", "text", "parts", "fullest", "blocks", "_folded")

    def __init__(self, label, pages=1, chars=0, repeated=False, text=None, parts=(), fullest=False, blocks=()):
        self.label, self.pages, self.chars, self.repeated, self.text = label, pages, chars, repeated, text
        self.parts, self.fullest, self.blocks, self._folded = list(parts), fullest, list(blocks), None

    def packed(self) -> list:
        return [self.label, self.pages, self.chars, self.repeated, self.text, [p.packed() for p in self.parts]]

    @classmethod
    def unpacked(cls, fields: list) -> Group:
        return cls(*fields[:5], parts=map(cls.unpacked, fields[5]))

    def copy(self) -> Group:
        parts = [p.copy() for p in self.parts]
        return Group(self.label, self.pages, self.chars, self.repeated, self.text, parts, self.fullest, self.blocks)

    def absorb(self, other: Group, same_pages: bool = False) -> None:
        """Take in a group with the same label, of other pages or from elsewhere on the same ones."""
        self.pages = max(self.pages, other.pages) if same_pages else self.pages + other.pages
        self.chars += other.chars
        self.repeated |= other.repeated or same_pages
        self.fullest |= other.fullest
        self.blocks += other.blocks
        if self.text != other.text:
            self.text = None
        pairs = aligned(self, other)
        for mine, new in pairs:
            if mine and new:
                mine.absorb(new, same_pages)
        self.parts, self._folded = [mine or new for mine, new in pairs], None

    def folded(self) -> list[Group]:
        """The parts, with up to three that follow each other again as one repeated group."""
        if self._folded is None:
            out: list[Group] = []
            for part in self.parts:
                out.append(part.copy())
                for width in (1, 2, 3):
                    if _labels(out[-width:]) == _labels(out[-2 * width : -width]):
                        for first, again in zip(out[-2 * width : -width], out[-width:]):
                            first.absorb(again, same_pages=True)
                        del out[-width:]
                        break
            self._folded = out
        return self._folded


def _labels(parts: list[Group]) -> list[str]:
    return [p.label for p in parts]


def aligned(one: Group, other: Group) -> list[tuple[Group | None, Group | None]]:
    """Pair the parts of two groups in order; a part without a partner stands alone."""
    left, right = one.parts, other.parts
    if _labels(left) != _labels(right):
        left, right = one.folded(), other.folded()
    pairs, i, j = [], 0, 0
    ahead, behind = _labels(left), _labels(right)
    while i < len(left) and j < len(right):
        if ahead[i] == behind[j]:
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
            continue
        # Skip to the nearer partner: of the right part on the left, or the other way round.
        skip = ahead.index(behind[j], i) - i if behind[j] in ahead[i:] else len(left)
        add = behind.index(ahead[i], j) - j if ahead[i] in behind[j:] else len(right)
        if add <= skip or skip == len(left):
            add = 1 if add == len(right) else add
            pairs += [(None, p) for p in right[j : j + add]]
            j += add
        else:
            pairs += [(p, None) for p in left[i : i + skip]]
            i += skip
    return pairs + [(p, None) for p in left[i:]] + [(None, p) for p in right[j:]]


def page_wrapper(found: list[Block]) -> Group:
    """The wrapper of a single page: its elements and texts as they stand."""
    root = Group("")
    open_groups: list[tuple[tuple[str, int], Group]] = []
    for number, block in enumerate(found):
        path = block.path[:_DEPTH]
        same = next((i for i, (step, (key, _)) in enumerate(zip(path, open_groups)) if step != key), min(len(path), len(open_groups)))
        del open_groups[same:]
        for step in path[same:]:
            group = Group(step[0])
            (open_groups[-1][1] if open_groups else root).parts.append(group)
            open_groups.append((step, group))
        text = Group(_LINKS if block.linked else _TEXT, chars=len(block.text), text=zlib.crc32(block.text.encode("utf-8", "replace")), blocks=[number])
        (open_groups[-1][1] if open_groups else root).parts.append(text)
    return root


def _varies(group: Group) -> bool:
    return group.label == _TEXT and group.text is None or any(map(_varies, group.parts))


def _mark_fullest(root: Group) -> None:
    """Mark the element with most text in its own paragraphs, lists and tables."""
    best, most = root, -1

    def own_text(group: Group) -> int:
        nonlocal best, most
        total = group.chars if group.label == _TEXT else 0
        for part in group.parts:
            inside = own_text(part)
            total += inside if _is_text(part) else 0
        if total > most and not _is_text(group):
            best, most = group, total
        return total

    own_text(root)
    best.fullest = True


def _is_text(group: Group) -> bool:
    return group.label in (_TEXT, _LINKS) or group.label.split(".")[0] in _TEXT_TAGS


class Wrapper:
    """A host's whole wrapper, ready to be matched with pages."""

    def __init__(self, root: Group):
        self.root, self.varies = root, _varies(root)
        _mark_fullest(root)

    def match(self, page: Group) -> tuple[set[int], set[int]]:
        """Blocks of the page that belong to the template, and those in the fullest element."""
        template, inside = set(), set()

        def follow(known: Group, part: Group, within: bool) -> None:
            within = within or known.fullest
            if within:
                inside.update(part.blocks)
            if self.varies and known.text is not None and self.root.pages == known.pages >= TEMPLATE_PAGES:
                template.update(part.blocks)
            for pair in aligned(known, part):
                if all(pair):
                    follow(*pair, within)

        follow(self.root, page, False)
        return template, inside


def main_blocks(found: list[Block], wrapper: Wrapper) -> list[str]:
    """A page's blocks that belong to its main text, by the wrapper of its host."""
    page = page_wrapper(found)
    template, inside = wrapper.match(page)
    level = max((b.main for b in found), default=0)
    if level:
        return [b.text for i, b in enumerate(found) if b.main == level and i not in template]
    if not inside:
        _, inside = Wrapper(page.copy()).match(page)
    title = {i for i, b in enumerate(found[: min(inside, default=0)]) if any(step.split(".")[0] == "h1" for step, _ in b.path)}
    return [b.text for i, b in enumerate(found) if i in inside | title and i not in template and not b.linked]


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Group] = {}
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            wrapper = page_wrapper(blocks(page.as_py() or ""))
            if host in held:
                held[host].absorb(wrapper)
            else:
                held[host] = wrapper
            if len(held) >= HELD_HOSTS:
                yield _packed(held)
                held.clear()
    if held:
        yield _packed(held)


def _packed(wrappers: dict[str, Group]) -> pa.RecordBatch:
    texts = [json.dumps(w.packed(), separators=(",", ":")) for w in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])


def _joined(wrappers: Iterable[str]) -> Group:
    whole = None
    for text in sorted(wrappers):
        part = Group.unpacked(json.loads(text))
        if whole is None:
            whole = part
        else:
            whole.absorb(part)
    return whole


def _join_group(group: pa.Table) -> pa.Table:
    wrapper = json.dumps(_joined(group.column("wrapper").to_pylist()).packed(), separators=(",", ":"))
    return pa.table({"host": group.column("host")[:1], "salt": group.column("salt")[:1], "wrapper": pa.array([wrapper])})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host, as ``host`` and JSON text ``wrapper``."""
    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_infer, "host string, wrapper string")
    for salt in (F.spark_partition_id() % SALTS, F.lit(0)):
        parts = parts.select("host", salt.alias("salt"), "wrapper").groupBy("host", "salt").applyInArrow(_join_group, "host string, salt int, wrapper string")
    return parts.select("host", "wrapper")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read: dict[str, Wrapper] = {}
    for batch in batches:
        texts = []
        for page, wrapper in zip(batch.column("html"), batch.column("wrapper").to_pylist()):
            if wrapper not in read:
                if len(read) >= HELD_HOSTS:
                    read.clear()
                read[wrapper] = Wrapper(Group.unpacked(json.loads(wrapper)))
            texts.append("\n".join(main_blocks(blocks(page.as_py() or ""), read[wrapper])))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. Character references are decoded, white space in a
    block becomes one space, and blocks are joined by line breaks in page order.

    A null or empty page has an empty text. Every row is read for itself, also one
    with a null or repeated id; pages without a host in their URL count as one host.
    Other columns are ignored. Memory is proportional to the longest page and to the
    different elements of a host's pages.
    """
    wrappers = stored(host_wrappers(pages), "page-wrappers").withColumnRenamed("host", "_host")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("_page_host"))
    found = rows.join(wrappers, F.col("_page_host") == F.col("_host")).select("page_id", "url", "html", "wrapper")
    return found.mapInArrow(_extract, pages.select("page_id", "url").schema.add("text", T.StringType()))
