"""Test PII replacement recall on realistic text. PII values are synthetic and marked with braces."""

import re

from gradehouse.llm.surrogates import surrogate_report
from tests.llm.corpora import documents

TEXTS = {
    "name": """
        The lease was countersigned on Friday by {Margaret Okonkwo}, who manages the building.
        Minutes: {Daniel Whitcombe} opened the meeting and {Priya Raghunathan} took notes.
        Hi {Tobias Lindqvist}, your order has shipped.
        According to Prof. {Anneliese Brandstätter}, the results were inconclusive.
        "We had no warning," {Ngozi Adeyemi} told reporters outside the court.
        Kind regards, {Fenella Marsh}
        Patient {Ruairi MacAllister} presented with a dry cough.
        The winner, {Steven Park}, 34, lives above the bakery.
        Please forward the invoice to {Laura D'Angelo} in accounts.
        {Wendell} T. {Harcourt} founded the firm after the war.
        PASSENGER: {ROBERT HALVORSEN} SEAT 14C
        Je m'appelle {Maëlle Fontaine} et j'habite à Lyon.
        Sehr geehrter Herr {Obermüller}, vielen Dank für Ihre Nachricht.
        La solicitud de {Carlos Mendoza Ruiz} fue aprobada ayer.
        Договор подписал {Сергей Волков} в присутствии нотариуса.
        Photo by {Emily Zhang} for the parish newsletter.
        My neighbour {Gulliver Stroud} keeps bees.
        {Henry Ashworth-Doyle} was promoted to sergeant in March.
        Emergency contact: {Rosalind Achterberg}
        The goal came from {Kwabena Osei} in the last minute.
        Nama saya {Rizky Pratama} dan saya tinggal di Bandung.
        Mrs {O'Shaughnessy} will see you now.
    """,
    "email": """
        Send your CV to {jobs+2031@careers.example}.org before May.
        From: <{m.okonkwo@mail.example}.net>
        (or try {T_Lindqvist88@example}.com).
        mailto:{d'angelo-l@accounts.example}.it?subject=Invoice
        E-Mail:{jörg.müller@beispiel.example}.de
        cc {a@example}.io,{b.c@example}.io
        'email': '{first.middle.last@dept.uni.example}.edu'
        連絡先は{taro.yamada@example}.jpです
        Questions...{help--desk@example}.com!
    """,
    "phone": """
        Call us on (415) {555-0132} between nine and five.
        Tel. +44 20 {7946 0958}, fax +44 20 {7946 0959}
        mobile: 07700 {900461}
        Rufen Sie an: +49 (0)30 {23125 478}.
        Appelez le 01 {99 00 12 34} pour réserver.
        WhatsApp +62 812-{5550-1987}
        toll-free 1-800-{555-0199}
        cell 312.{555.0177} after six
        +{61491570156} is my new number
        Landline (02) {5550 1234}
    """,
    "number": """
        Card 5555 {5555 5555 4444}, expiry next June.
        Paid with {378282246310005} at the kiosk.
        visa:4012-{8888-8888-1881}
        SSN 987-{65-4320} on file.
        IBAN DE89 {3704 0044 0532 0130} 00
        Failed login from {203.0.113.77}:52144
        Gateway is {198.51.100.1}/24.
        inet6 {2001:db8::ff00:42:8329} scope global
        client=[{2001:0DB8:0000:0000:0000:8A2E:0370:7334}]
        It resolved to {192.0.2.200}.
    """,
    "credential": """
        export AWS_SECRET_ACCESS_KEY={je7MtGbClwBF/2Zp9Utk/h3yCo8nvbEXAMPLE}
        The wifi password: {Tr0ub4dor&3}
        "apiKey": "{9c1f0e7a2b}",
        curl -H "Authorization: Bearer {abc123.def456.ghi789}" localhost
        Found {ghp_madeUpMadeUpMadeUp0123456789abcd} in the log.
        DATABASE_URL=mysql://root:{p4ss-w0rd}@localhost/shop
        client_secret => '{kept in the drawer}'
        Server=db;Uid=sa;Pwd={Winter2031};
        https://api.example.com/v1?access_token={Zm9vYmFyYmF6cXV4}
        My password is {correcthorse9}, please keep it safe.
    """,
}


def test_recall_is_at_least_90_percent_per_pii_type(spark):
    cases = [
        (pii_type, line.strip())
        for pii_type, text in TEXTS.items()
        for line in text.splitlines()
    ]
    rows = [
        (doc_id, re.sub("[{}]", "", line)) for doc_id, (_, line) in enumerate(cases)
    ]

    report = sorted(surrogate_report(documents(spark, rows), "test key").collect())

    outcomes = {pii_type: [] for pii_type in TEXTS}
    for (pii_type, line), row in zip(cases, report):
        for value in re.findall("{(.*?)}", line):
            leaked_tokens = set(re.findall(r"\w{4,}", value)) & set(
                re.findall(r"\w+", row.text)
            )
            outcomes[pii_type].append(not leaked_tokens and value not in row.text)
    recall = {
        pii_type: (sum(replaced), len(replaced))
        for pii_type, replaced in outcomes.items()
    }
    assert all(
        num_replaced >= 0.9 * total for num_replaced, total in recall.values()
    ), recall
