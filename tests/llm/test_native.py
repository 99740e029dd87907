"""Operators made of SQL functions alone, against plain versions of their rules.
All dialogues and personal data are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from panelstat.llm import winnow
from panelstat.llm.chat import rotate_perspectives
from panelstat.llm.jobs import document_fingerprints
from panelstat.llm.surrogates import replace_personal_data


def test_winnowing_matches_a_plain_version(spark):
    texts = ["a b c d e f g h i j a b c d e f g h", "One two", "", None, "a a a a a a a a a a a a", "B b, c! D e f g h i j k l m n o p"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    count = lambda t: len(re.findall(r"\w+", t or ""))
    hashed = winnow.add_marks(df, "text", "all", window=1).select("id", F.transform("all", winnow.hash_of).alias("h")).collect()
    marks = winnow.add_marks(df, "text", "m").select("id", F.transform("m", lambda x: F.struct(winnow.hash_of(x), winnow.position_of(x))).alias("m")).collect()
    for every, found in zip(sorted(hashed), sorted(marks), strict=True):
        h = every.h
        assert len(h) == (max(1, count(texts[every.id]) - 2) if count(texts[every.id]) else 0)
        spans = [range(i, i + 6) for i in range(len(h) - 5)] or [range(len(h))] * bool(h)
        want = dict.fromkeys((h[i], i) for s in spans for i in [min(s, key=lambda k: (h[k], -k))])
        assert [tuple(x) for x in found.m] == list(want)


def test_edited_documents(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = sorted(docs, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    for r in document_fingerprints(spark, sf001).collect():
        text, half = docs[r.doc_id], len(docs[r.doc_id]) // 2
        edited = text[: len(text) - half] + docs[following[r.doc_id]][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_dialogues_from_every_side(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes <|im_end|>"), (1, 2, "bob", "Yes <|im_end|>"), (1, 300, "ann", None), (None, None, None, "?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.participant, r.part): r for r in rotate_perspectives(turns, part=3).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (None, "unknown", 0)}
    ann = found[1, "ann", 0]
    assert ann.rendered == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nYes < |im_end|><|im_end|>\n"
    assert [ann.rendered[m.start : m.end] for m in ann.masks] == ["Hi<|im_end|>\n"]
    assert found[1, "bob", 1].masks == [] and found[1, "ann", 0].n_turns == 3
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_parts_are_cut_by_the_number_of_turns(spark):
    rows = [(None, None, "ann", f"a{i}") for i in range(600)] + [(None, 0, "system", "Be brief.")]
    rows += [(1, 0, "system", "Be kind.")] + [(1, 1000 * i, "bob", f"b{i}") for i in range(1, 600)] + [(2, 9000, "eve", "Hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.part): r for r in rotate_perspectives(turns).collect()}
    assert {k: r.n_turns for k, r in found.items()} == {(None, 0): 256, (None, 1): 256, (None, 2): 89, (1, 0): 256, (1, 1): 256, (1, 2): 88, (2, 0): 1}
    bob = [found[1, part] for part in range(3)]
    assert all(r.rendered.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r.rendered.count("Be kind.") == 1 for r in bob)
    assert [r.rendered[m.start : m.end] for r in bob for m in r.masks] == [f"b{i}<|im_end|>\n" for i in range(1, 600)]


def test_surrogates_keep_kind_form_and_identity(spark):
    texts = [
        "Mail anna.b@mail.example.com or anna.b@mail.example.com, ip 10.0.200.7.", "Card 4111 1111 1111 1111 and 4111111111111111",
        "Mrs. Anna Bauer and Mr. Bauer", "+1 (369) 555-1339", "nothing, 12 or 3.14 on 2024-01-02", "", None,
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    out = {r.doc_id: r for r in replace_personal_data(docs, "secret", found="found").collect()}
    mails = re.findall(r"[a-z]{4}\.[a-z]@[a-z]{4}\.[a-z]{7}\.com", out[0].text)
    assert len(mails) == 2 and mails[0] == mails[1] and "anna" not in out[0].text and "10.0.200.7" not in out[0].text
    assert all(int(x) < 256 for x in re.search(r"ip ([\d.]+)\.", out[0].text)[1].split("."))
    a, b = re.findall(r"\d[\d ]+\d", out[1].text)
    digits = [int(x) for x in b]
    assert a.replace(" ", "") == b != "4" + "1" * 15 and len(b) == 16
    assert sum(x if i % 2 else sum(divmod(2 * x, 10)) for i, x in enumerate(digits)) % 10 == 0
    name = re.fullmatch(r"Mrs\. (\w{4}) (\w{5}) and Mr\. (\w{5})", out[2].text)
    assert name[2] == name[3] != "Bauer" and name[1][-1] == "a"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[3].text) and out[3].text != texts[3]
    assert [out[i].text for i in (4, 5, 6)] == texts[4:]
    assert all(r.found.different == r.found.surrogates for r in out.values())
    many = spark.range(3000).select(F.format_string("+1 (200) 555-%04d", "id").alias("text"))
    assert replace_personal_data(many, "secret").distinct().count() == 3000


def test_long_names_and_secrets_are_replaced_to_their_end(spark):
    # All names and keys are made up for the test.
    secrets = ["0123456789abcdef" * 16, "sk-" + "Ab1" * 53 + "c", "0f" * 20_000]
    texts = ["Sr. Juan Carlos García López vino", "Mr. Anna Maria Luisa Bauer Mr. Miller", "Mr. Bauer Anna.Bauer@mail.example.com", *(f"key {x} end" for x in secrets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert re.fullmatch(r"Sr\. \w{4} \w{6} \w{6} \w{5} vino", out[0]) and not re.search("Juan|Carlos|García|López", out[0])
    assert re.fullmatch(r"Mr\. \w{4} \w{5} \w{5} \w{5} Mr\. \w{6}", out[1]) and not re.search("Bauer|Miller", out[1])
    assert re.fullmatch(r"Mr\. \w{5} \w{4}\.\w{5}@\w{4}\.\w{7}\.com", out[2]) and not re.search("Anna|Bauer", out[2])
    for secret, text in zip(secrets, out[3:], strict=True):
        new = re.fullmatch(r"key (\S+) end", text)[1]
        assert len(new) == len(secret) and all(new[i : i + 16] != secret[i : i + 16] for i in range(0, len(new) - 16, 16))


def test_secrets_of_letters_only(spark):
    # The keys are made up for the test.
    keys = ["sk_live_abcdefghijklmnopqrst", "abcdef" * 6]
    docs = spark.createDataFrame([(f"key {x} end{more}",) for x in keys for more in ("", " 1")], "text string")
    out = [r.text for r in replace_personal_data(docs, "secret").collect()]
    assert [f"{x} 1" for x in out[::2]] == out[1::2] and not any(x in text for x in keys for text in out)


def test_names_numbers_and_addresses_of_many_forms(spark):
    # All persons, numbers and addresses are made up for the test.
    hidden = {
        "Mr. Bauer called. Later Bauer left, with Bauer's hat.": ["Bauer"], "Dr. Anna Bauer came": ["Anna", "Bauer"], "Prof. Dr. Weber": ["Weber"],
        "Mr. O'Neill and O'Neill": ["O'Neill", "Neill"], "Mr. 李 left": ["李"], "Mr. de la Cruz": ["Cruz"], "call 01 23 45 67 89 now": ["45 67"],
        "or 020 7946 0958": ["7946"], "or 0171 1234567": ["1234567"], "or 5551234567.": ["5551234567"], "mail jose@exämple.com": ["jose", "exämple"],
    }
    kept = [
        "ISBN 978-3-16-148410-0 and 9783161484100", "ISBN 0-306-40615-2 or ISBN 0306406152", "see commit " + "0a1b2c3d" * 5, "The Bauer of 1999, 3.14159",
        "at 1700000000 on 2024-01-02 and 12345",
    ]
    docs = spark.createDataFrame(list(enumerate([*hidden, *kept])), "doc_id int, text string")
    out = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert [(old, new) for (old, parts), new in zip(hidden.items(), out) if any(p in new for p in parts) or len(new) != len(old)] == []
    assert out[len(hidden) :] == kept
    first, second, third = re.fullmatch(r"Mr\. (\w+) called\. Later (\w+) left, with (\w+)'s hat\.", out[0]).groups()
    assert first == second == third


def plain_dialogues(turns: list[tuple], part: int | None) -> set[tuple]:
    """Every view of every conversation, turn by turn; for speakers and texts that need no escaping."""
    convs = {}
    numbered = {t for t in turns if t[1] is not None}
    for turn in [*numbered, *(t for t in turns if t[1] is None)]:
        convs.setdefault(turn[0], []).append((float("-inf") if turn[1] is None else turn[1], turn[2], turn[3]))
    views = set()
    for conv, said in convs.items():
        said.sort()
        size = part or len(said)
        for first in range(0, len(said), size):
            opening = sorted(t for t in said[:first] if t[1] == "system")
            for who in {t[1] for t in said} - {"system"}:
                rendered = ""
                for _, speaker, text in [*opening, *said[first : first + size]]:
                    role = "assistant" if speaker == who else speaker if speaker == "system" else f"user name={speaker}"
                    rendered += f"<|im_start|>{role}\n{text}<|im_end|>\n"
                views.add((conv, who, first // size, len(said[first : first + size]), rendered))
    return views


@pytest.mark.parametrize("part", [None, 4, 256])
def test_dialogues_equal_plain_version(spark, part):
    draw = random.Random(8)
    # Turns that are made up for the test; some have no number and repeat what was said.
    turns = [(c, draw.choice([None, *range(12)]), draw.choice(["system", "ann", "bob", "eve"]), draw.choice(["yes", "no", ""])) for c in range(12) for _ in range(draw.randint(1, 14))]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = rotate_perspectives(frame, part=part).select("conv_id", "participant", "part", "n_turns", "rendered").collect()
    assert {tuple(r) for r in found} == plain_dialogues(turns, part) and len(found) == len({tuple(r) for r in found})
