"""Words as arrays: hashes must not depend on where a word stands or how texts are cut."""

import pyarrow as pa

from attendlens.llm import wordarrays


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = wordarrays.texts_of(pa.array(["one two one", None, "", " two\tthree\n" * 20, "x" * 100 + " one"]))
    whole = wordarrays.words_of(texts)
    monkeypatch.setattr(wordarrays, "HASHED_BYTES", 7)
    in_blocks = wordarrays.words_of(texts)
    assert whole.hashes.tolist() == in_blocks.hashes.tolist()
    words = [texts.data[a:b].tobytes() for a, b in zip(whole.starts, whole.ends)]
    assert len(set(zip(words, whole.hashes.tolist()))) == len(set(words)) == len(set(whole.hashes.tolist())) == 4


def test_texts_without_words_have_no_hashes():
    words = wordarrays.words_of(wordarrays.texts_of(pa.array([None, "", " \n"], pa.string())))
    assert len(words.hashes) == 0 and words.rows.tolist() == [0, 0, 0, 0]
