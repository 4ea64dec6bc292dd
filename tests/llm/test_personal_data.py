"""Personal data in made-up texts; every address and number here is invented."""

from __future__ import annotations

import random
import re
import zlib

from cohortlens.llm import personal_data
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns as they are written, and each kind's check on what they match."""

    def luhn(digits):
        total = 0
        for at, digit in enumerate(reversed(digits)):
            value = int(digit) * (1 + at % 2)
            total += value - 9 if value > 9 else value
        return total % 10 == 0

    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
        "card": lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m)),
        "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    return {kind: [m.span() for m in re.finditer(p, text) if checks[kind](m[0])] for kind, p in PATTERNS.items()}


def test_strict_spans_equal_the_patterns():
    pick = random.Random(1)
    parts = ["a", "b.c", "@", "@x.yz", "@@", ".", "-", "+", "+1", " ", "(", ")", "1", "25", "256", "0001", "4111111111111111", "1.2.3.4", "é", "\n", "_"]
    for _ in range(20000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 14)))
        assert personal_data.strict_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" * 150_000, "@a" * 150_000, "1 " * 150_000, "(" * 300_000):
        personal_data.strict_spans(text)
        list(personal_data.candidates(text))


def made_up_documents():
    pick = random.Random(2)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(400):
        phone = f"({number(3)}) 555-{number(4)}"
        rows.append((i, f"please call +1 {phone} today or write to u{number(2)}@mail.example.com, see part {number(9)} of file {number(3)}-{number(6)}"))
    return [*rows, (1000, "please call (212) 555-0188 today"), (1001, "see part 123456789 of it")]


def test_candidates_of_the_learned_form_are_added_and_redacted(spark):
    documents = documents_df(spark, made_up_documents())
    selector = personal_data.learn_selector(documents)
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents, selector).collect()}
    assert found[1000].spans == "phone:12:26" and found[1000].n_phone == 0
    assert found[1001].spans == ""
    assert all(set(r.strict.split(",")) <= set(r.spans.split(",")) for r in found.values() if r.strict)
    texts = {r.doc_id: r for r in personal_data.redact_documents(documents, selector).collect()}
    assert texts[1000].text == "please call [PHONE] today" and texts[1000].n_chars == len(texts[1000].text)
    assert texts[0].text.startswith("please call [PHONE] today or write to [EMAIL], see part")


def test_spelled_out_addresses_are_found_in_texts_not_learned_from(spark):
    """Nine of ten at least, and next to nothing where a sentence only looks alike."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abdegilmnorstu") for _ in range(pick.randint(2, 9)))
    sentence = lambda: " ".join([word().capitalize(), *(word() for _ in range(pick.randint(3, 9)))]) + "."
    prose = lambda: " ".join(sentence() for _ in range(6))
    address = lambda at, dot: f"{word()}{pick.choice(['.', '_', ''])}{word()}{at}{word()}{dot}{pick.choice(['com', 'org', 'net', 'de'])}"
    known = [(n, f"{prose()} Write to {address('@', '.')} now. {prose()}" if n % 2 else prose()) for n in range(600)]
    selector = personal_data.learn_selector(documents_df(spark, known))
    found = clean = 0
    for n in range(300):
        at, dot = pick.choice([(" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", ".")])
        spelled, before = address(at, dot), f"{prose()} Write to "
        spans = selector.spans(f"{before}{spelled} now. {prose()}")["email"]
        found += any(a < len(before) + len(spelled) and len(before) < b for a, b in spans)
        alike = f"{prose()} We {word()} (at) {word()}. {prose()}"
        clean += not selector.spans(alike)["email"]
    assert found >= 270 and clean >= 294, (found, clean)


def test_copies_of_one_candidate_leave_room_for_the_others(spark):
    """The copied text is made up so that its number comes first in the order of the draw."""
    copied = min((f"see part {n:09d}" for n in range(50_000)), key=lambda text: zlib.crc32(text.encode()))
    documents = documents_df(spark, [*made_up_documents(), *((2000 + n, copied) for n in range(700))])
    selector = personal_data.learn_selector(documents)
    found = personal_data.find_personal_data(documents, selector).where("doc_id = 1000").first()
    assert found.spans == "phone:12:26"


def test_a_form_that_comes_after_thousands_of_others_is_learned(spark):
    """The texts are made up so that every part number comes before every phone number in the order of their hashes."""
    later = lambda text: zlib.crc32(text.encode()) >= 2**31
    parts = [text for text in (f"see part {n:09d}" for n in range(100_000, 109_000)) if not later(text)]
    phones = [text for text in (f"please call +1 (212) 555-{n:04d}" for n in range(900)) if later(text)]
    assert len(parts) > 4000 and len(phones) > 300
    selector = personal_data.learn_selector(documents_df(spark, list(enumerate(parts + phones))))
    assert selector.spans("please call (212) 555-0188")["phone"] == [(12, 26)]
    assert not any(selector.spans("see part 123456789").values())


def test_a_form_that_stands_in_one_part_of_the_candidates_is_learned(spark):
    """The short numbers are made up so that all of them fall into one of the parts by which thresholds are set."""
    phones = [f"please call +1 (212) 555-{n:04d}" for n in range(400)] + [f"see part {n:09d}" for n in range(400)]
    short = [text for text in (f"see desk +{n:08d}" for n in range(900)) if zlib.crc32(text.encode()) % 3 == 0]
    selector = personal_data.learn_selector(documents_df(spark, list(enumerate(phones + short))))
    assert selector.spans("see desk 12345678")["phone"] == [(9, 17)]
    assert not any(selector.spans("see part 123456789").values())


def test_every_sentence_end_is_a_look_alike():
    made = list(personal_data.made_addresses("We met there. They left early. Nobody else came. Then", []))
    assert len(made) == 3 and not any(is_address for _, _, is_address in made)


def test_odd_rows(spark):
    documents = with_clashing_columns(documents_df(spark, ODD_ROWS))
    selector = personal_data.learn_selector(documents)
    assert personal_data.find_personal_data(documents, selector).where("spans = ''").count() == len(ODD_ROWS)
    assert sorted(map(repr, personal_data.redact_documents(documents, selector).collect())) == sorted(map(repr, documents.collect()))
    assert personal_data.find_personal_data(documents.where("false"), selector).count() == 0
