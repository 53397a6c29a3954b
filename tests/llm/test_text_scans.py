"""Scans of single documents: credentials, personal data, languages, token ids, quality."""
import os
import random
import re

import pytest
import tiktoken

from strata.llm import bpe, credentials, language, personal, quality

SCHEMA = "doc_id long, text string, lang string, source string, id string, kind string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """NULL and empty texts, repeated rows, a long text, and columns named like internal ones."""
    texts = [None, "", " \n\t ", "one word", "one word", "the cat sat on the mat and saw " * 3000]
    return spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_credentials_match_plain_patterns():
    rng = random.Random(5)
    parts = ["token", "Secret", "api_key", "=", ": ", '"', "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", " ", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))  # made up for the test
        plain = [(*m.span(), "assign") for m in credentials.ASSIGN.finditer(text) if len(m[1]) >= 6]
        plain += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(credentials.find_secrets(text)) == sorted(plain)


def test_token_checksum_decides():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up for the test
    good = f"ghp_{body}{credentials.checksum(body)}"
    assert credentials.find_secrets(f"see {good}.") == [(4, 44, "checked")]
    assert credentials.find_secrets(f"see ghp_{body}AAAAAA.") == []


def test_personal_data_matches_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "@", "@", ".", "x.y@z.w", "1", "255", "4111111111111111", "+", "-", " ", "(", ")", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in personal.find_fixed(text) if s[0] == "email"] == [
            ("email", *m.span()) for m in personal.EMAIL.finditer(text)]


def test_contexts_reveal_unseen_numbers(spark):
    # Made-up people; the last number fits no fixed pattern.
    rows = [(i, f"Please call mobile number +1 (555) 555-01{i:02d} today") for i in range(20)]
    rows += [(50, "Please call mobile number 5550199123 today"), (51, "It cost about 5550199123 in total"),
             (52, "We counted roughly 77001234 birds")]
    found = by_id(personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [s.kind for s in found[50].spans] == ["other"]
    assert [s.kind for s in found[0].spans] == ["phone"]
    assert not found[52].spans


def test_contexts_with_marks_and_text_after(spark):
    # Made-up records; the last three numbers fit no fixed pattern.
    rows = [(i, f'{{"phone":"+1 555 555 01{i:02d}", "n": {i}}} or (+1 555 556 01{i:02d}) by fax') for i in range(20)]
    rows += [(50, '{"phone":"5550199123", "n": 1}'), (51, "reach us or (5550199124) by fax"), (52, '{"size":"5550199125"}')]
    # The same number elsewhere is none, nor is one in the place of many numbers that fail the card checksum.
    rows += [(60, "it weighs 5550199123 grams"), (61, "paid with 5550199126")]
    rows += [(70 + i, f"paid with 411111111111{i:04d}") for i in range(90)]
    found = by_id(personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: [(s.kind, s.start) for s in found[i].spans] for i in (50, 51, 52, 60, 61)} == {
        50: [("other", 10)], 51: [("other", 13)], 52: [], 60: [], 61: []}


def test_contexts_hold_whole_words():
    long_word = "x" * 100
    one, two, other = (personal.contexts_of(f"{w} 1234567", len(w) + 1, len(w) + 8) for w in
                       (long_word, long_word.upper(), "y" + long_word))
    assert one == two != other


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_encoding_equals_reference_and_round_trips(ranks):
    reference = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder, rng = bpe.Encoder(ranks), bpe.Decoder(ranks), random.Random(3)
    letters = "aabcstremdlv'''' ' \n\t 　é漢12½!?.,-  _\x1c\x85İ😀\0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(5000)]
    texts += ["x" * 5000, "thequickbrownfox" * 50, ""]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == reference.encode_ordinary(text)
        data, offsets = decoder.decode(ids)
        assert data == text.encode() and len(offsets) == len(ids)


def test_language_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = language.train(docs.where("doc_id % 3 <> 0"))
    found = by_id(language.identify(docs, model))
    held_out = [r for r in docs.where("doc_id % 3 = 0").collect() if r.lang and r.text]
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held_out) > 0.95 * len(held_out)


def test_quality_statistics_and_labels(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    scored = by_id(quality.score_quality(docs))
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (scored[row.doc_id].n_words, scored[row.doc_id].n_repeat_words) == (len(words), len(covered))
    labels = spark.read.parquet(f"{sf}/labels.parquet").where("quality = 1").collect()
    assert sum(scored[r.doc_id].quality >= 0.5 for r in labels) > 0.98 * len(labels)


def test_odd_rows_have_defined_results(spark, odd_rows):
    assert {i: len(r.secrets) for i, r in by_id(credentials.scan_secrets(odd_rows)).items()} == dict.fromkeys(range(6), 0)
    assert {i: len(r.spans) for i, r in by_id(personal.find_personal_data(odd_rows)).items()} == dict.fromkeys(range(6), 0)
    tokens = by_id(bpe.decode_ids(bpe.encode_texts(odd_rows)))
    assert (len(tokens[0].ids), len(tokens[1].ids), bytes(tokens[3].bytes)) == (0, 0, b"one word")
    assert {r.lang_pred for r in language.identify(odd_rows, language.train(odd_rows)).collect()} == {"und"}
    assert by_id(quality.score_quality(odd_rows))[0].n_words == 0


def test_empty_tables(spark, odd_rows):
    none = odd_rows.where("false")
    for result in (credentials.scan_secrets(none), personal.find_personal_data(none), bpe.encode_texts(none),
                   language.identify(none, language.train(none)), quality.score_quality(none)):
        assert result.count() == 0


def test_one_pass_gives_the_same_tokens_as_two(spark):
    docs = spark.createDataFrame([(1, "Ünïcode words, it's 12  spaces\n"), (2, None), (3, ""), (4, "ab " * 400_000)],
                                 "doc_id bigint, text string")
    one = bpe.tokenise(docs).collect()
    assert one == bpe.decode_ids(bpe.encode_texts(docs)).collect()
    assert bytes(one[3].bytes).decode() == "ab " * 400_000 and one[1].ids == []
