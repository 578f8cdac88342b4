import random

import numpy as np
from tokenizers import Tokenizer

from taxilens.llm import packing
from taxilens.llm.packing import END, WINDOW, Index, encoder, fill_windows, pack_documents, split_end, tokenizer_path


def round_trip(spark, texts):
    """Pack the texts, check every place, and return the sequence lengths."""
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer_path()).collect()
    whole = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in texts:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], dtype="<u4") for r in own]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, END]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    lengths = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == lengths.get(r["sequence_id"], 0)
        lengths[r["sequence_id"]] = r["offset"] + r["length"]
    return sorted(lengths.values())


def test_every_token_has_one_place(spark):
    rng = random.Random(1)
    words = ["the", "garden", "12", "don't", "\n", "  ", "é", "x\u0085y", "\x1c", "<|endoftext|>", "!!"]
    texts = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 200, 900, 5000])))) for i in range(60)]
    lengths = round_trip(spark, [*texts, (100, None), (101, "")])
    assert max(lengths) == WINDOW
    padding = sum(WINDOW - n for n in lengths if n & (n - 1))
    assert padding < WINDOW


def test_windows_hold_lexical_neighbours():
    rng = np.random.default_rng(2)
    topics = [rng.permutation(np.arange(t * 500, t * 500 + 500))[:400].astype(np.uint32) for t in range(4) for _ in range(10)]
    order = rng.permutation(40)
    texts = [topics[i] for i in order]
    windows = fill_windows(np.full(40, 400), Index(texts, np.ones(2000), 400.0))
    mixed = sum(len({order[text] // 10 for text, _, _ in window}) > 1 for window in windows)
    assert mixed <= 4 and sum(size for window in windows for _, _, size in window) == 16_000


def test_close_texts_share_a_shard(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("lor", "min", "tag", "ver", "sol", "ken")]
    topics = [rng.sample(words, 12) for _ in range(100)]
    texts = [(i, " ".join(rng.choices(topics[i % 100], k=40) + rng.choices(words, k=20))) for i in range(400)]
    monkeypatch.setattr(packing, "SHARD_TOKENS", 3_000)
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer_path(), keep_ids=False).collect()
    shard = {r["doc_id"]: r["sequence_id"] >> 34 for r in rows}
    together = [any(shard[i] == shard[j] for j in range(i % 100, 400, 100) if j != i) for i in range(400)]
    assert len(set(shard.values())) >= 15 and sum(together) >= 320


def test_the_end_is_split_into_powers_of_two():
    assert split_end([(0, 0, 1000), (1, 5, 300)]) == [[(0, 0, 1000), (1, 5, 24)], [(1, 29, 256)], [(1, 285, 20)]]
    assert split_end([]) == []


def test_words_are_remembered_only_up_to_a_limit(monkeypatch):
    words = packing.WordEncoder(tokenizer_path())
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    texts = ["a b c d", "e f g a", "h a b"]
    assert [ids.tolist() for ids in words.encode(texts)] == [ids.tolist() for ids in encoder(tokenizer_path()).encode(texts)]


def test_a_word_is_tokenised_once_whatever_follows_it():
    words = packing.WordEncoder(tokenizer_path())
    tokenised, plain = [], words._word_ids
    words._word_ids = lambda word: tokenised.append(word) or plain(word)
    names = [f"{a}{b}" for a in ("gar", "riv", "mount", "for") for b in ("den", "er", "ain", "est")]
    ends = ["", ".", ",", "!!", "...", ")", ":", "***"]
    texts = ["x " + " ".join(name + end for name in names) for end in ends]
    whole = Tokenizer.from_file(tokenizer_path())
    assert [ids.tolist() for ids in words.encode(texts)] == [whole.encode(text).ids for text in texts]
    assert len(tokenised) == len(set(tokenised)) == 1 + len(names) + len(ends) - 1


def test_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "ENCODED_CHARACTERS", 500)
    rng = random.Random(5)
    parts = ["a", "é", "e\u0301", "ж", "中", "1", "²", "'s", "'", "...", "(", "_", " ", "  ", "\n", "\r\n", "\u00a0", "\u2003", "\x00"]
    parts += ["\x1c", "\u200b", "<|endoftext|>", "<|", "😀", "\U00020000", "\u0378", "\ua7cb"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 5, 50, 3000]))) for _ in range(300)]
    texts += [f"a{chr(code)}.{chr(code)}b {chr(code)}{chr(code)}1" for code in range(0x3000)]
    whole = Tokenizer.from_file(tokenizer_path())
    assert [ids.tolist() for ids in encoder(tokenizer_path()).encode(texts)] == [whole.encode(text).ids for text in texts]


def test_odd_rows(odd_docs, no_docs):
    packed = pack_documents(odd_docs, tokenizer_path(), keep_ids=False)
    assert packed.where("doc_id in (1, 2)").select("length", "doc_tokens").distinct().collect() == [(1, 1)]
    assert packed.where("doc_id = 4 and start = 0").count() == 2
    assert pack_documents(no_docs, tokenizer_path()).collect() == []
