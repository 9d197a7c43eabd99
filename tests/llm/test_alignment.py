"""Token alignment against a plain walk over the bytes of each text."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from made_up_text import prose

from servicerlake.llm import alignment


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(tokenizer_dir, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, alignment.PIECES))


def plain(text, vocabularies):
    """(groups as text, links) of one text, encoded whole; None if the bytes do not come back."""
    a, b = vocabularies
    if not text:
        return None
    want = (" " + text).encode()
    entries_a, entries_b = alignment._byte_level_entries(a), alignment._piece_entries(b)
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if b"".join(entries_a[i] for i in ids_a) != want or b"".join(entries_b[i] for i in ids_b) != want:
        return None
    ends_a, ends_b = np.cumsum([len(entries_a[i]) for i in ids_a]), np.cumsum([len(entries_b[i]) for i in ids_b])
    common = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
    groups = []
    for low, high in zip([0, *common], common, strict=False):
        side = [",".join(str(i) for i, end in zip(ids, ends, strict=True) if low < end <= high) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
        groups.append("|".join(side))
    links, at = [], 0
    for i, end in zip(ids_a, ends_a.tolist(), strict=True):
        links += [(i, j) for j, low, high in zip(ids_b, [0, *ends_b.tolist()], ends_b.tolist(), strict=False) if low < end and high > at]
        at = end
    return len(ids_a), len(ids_b), ";".join(groups), links


TEXTS = ["Hello world, it's fine.", "a  b \n c\n\n  d ", " lead", "tab\tand space", "<|endoftext|> <s> <0x0A>", "日本語 текст 🙂 naïve",
         "▁ odd", "x" * 300 + " " + "🙂" * 50, "  ", "\n", "it is it is it is", None, "", "1234567 89,001.5 (a)b"]


def test_alignment_equals_a_walk_over_whole_texts(spark, vocabularies, tokenizer_dir):
    texts = [*TEXTS, prose(1, 80), prose(1, 80), prose(2, 3000)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    paths = [os.path.join(tokenizer_dir, name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]
    size = vocabularies[1].get_piece_size()
    aligned = alignment.align(documents, *paths).cache()
    found = {r.id: r for r in alignment.with_link_counts(aligned, alignment.pair_counts(aligned, size)).collect()}
    want = {i: plain(t, vocabularies) for i, t in enumerate(texts)}
    counts = collections.Counter(pair for w in want.values() if w for pair in set(w[3]))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert [i for i, w in want.items() if w is None] == [6, 11, 12]
    for i, w in want.items():
        n_a, n_b, groups, links = w or (0, 0, "", [])
        assert (found[i].n_a, found[i].n_b, found[i].groups, found[i].n_links) == (n_a, n_b, groups, len(links))
        assert found[i].n_groups == (groups.count(";") + 1 if groups else 0)
        assert found[i].n_best == sum(counts[pair] == best[pair[0]] for pair in links)
        assert found[i].count_sum == sum(counts[pair] for pair in links)


def test_pointers_reach_the_end_of_one_long_group():
    # The tokens of one side are shifted by a byte against the other, so only the last two end together.
    ends_a, ends_b = np.append(np.arange(2, 20_000, 2), 20_001), np.append(np.arange(1, 20_000, 2), 20_001)
    groups_a, groups_b = alignment.group_ends(ends_a, ends_b)
    assert set(groups_a) == set(groups_b) == {len(ends_b) - 1}


def test_query_and_empty_table(spark, tmp_path, tables_dir, odd_documents, tokenizer_dir):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = alignment.document_alignments(spark, str(tmp_path)).collect()
    assert len(found) == odd_documents.count()
    assert {r.groups_sha256 for r in found if r.n_a == 0} == {""}
    odd_documents.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert alignment.document_alignments(spark, str(tmp_path / "none")).count() == 0
