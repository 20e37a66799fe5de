"""Generate small synthetic input tables with ties, duplicates and malformed values.

Values are sampled from short lists so that collisions that are occasional in real data occur
often: equal amounts, shared reference numbers and identical message timestamps.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from ledgerloom.schema import RAW_COLUMNS
from tests.support import HEADER, NOON, cells, line, make_upload

ACCOUNTS = [7, 7, 7, 7, -3, 0, 11, 12, 13, 14, 2**62]
SHOPS = [
    "CORNER CAFE",
    "CORNER CAFÉ",
    "CORNER CAFES",
    "KORNER CAFE",
    "CORNERCAFE",
    "K.V.ZED'S 24X7",
    "FUEL STOP",
    "FUEL STOP",
    "Großhandel",
    "दुकान MART",
    "A-ONE FUEL",
    " ",
    "OTHER",
    "50% OFF",
]
REMARKS = [
    "Bill",
    "Bill",
    "",
    "rent-may",
    "Refund",
    "reversal",
    "SALARY",
    'it\'s \\ "due", now',
]
OTHER_NARRATIONS = [
    "NEFT CR-1-MILLS LTD-SALARY-MAR",
    "ACH D-LOAN CO-HOME EMI-1",
    "ACH D--X",
    "ACH D-FUND-MF SIP",
    "NWD-123456XXXXXX7890-B1-CASH",
    "CHQ PAID",
    "CHQ PAID-1-",
    "CHQ PAID-2-COOK SALARY",
    "ECOM PUR/123456XXXXXX7890/BOOKS",
    "INT.PD:01/01/2025",
    "INTXPD",
    "CURRENT A/C CHG",
    "UPI--x",
    "upi-corner cafe-a@b",
    "UPI-NO ADDRESS-1",
    "SWEEP\nTO DEPOSIT",
    "NA",
    " NA",
    "",
    None,
]
BAD_DATES = [
    None,
    "",
    "NA",
    " ",
    "31/02/2025",
    "03/25/2025",
    "5/3/25",
    "2025-03-05",
    " 05/03/2025",
    "05/03/2025\n",
    "05/03/2025 10:00",
    "Date",
    "00/01/2025",
]
TYPICAL_AMOUNTS = [
    "10",
    "10.00",
    "20.50",
    "35.5",
    "99.99",
    "100",
    "1,234.50",
    "1,235.50",
]
EDGE_CASE_AMOUNTS = [
    "1,23,456.00",
    "1e3",
    "0.005",
    "2.675",
    "-20.50",
    "+.5",
    "500 Dr",
    "(5.0)",
    "inf",
    ",",
    "\xa010",
    "0",
    "1" * 21,
    "NaN",
    "",
]
REF_NOS = [
    "000000000000",
    "111111111111",
    "222222222222",
    " 111111111111\t",
    "42",
    "",
    None,
]
KEYWORDS = [
    (1, "Income", "SALARY"),
    (1, "Income", "INT.PD"),
    (2, "Rent", "rent"),
    (3, "Loan EMI", " EMI"),
    (3, "Investments", "MF SIP"),
    (4, "Dining Out", "CORNER CAFE"),
    (4, "Groceries", "CAFE"),
    (5, "Fuel", "FUEL"),
    (5, "Fuel", "FUEL"),
    (5, "Fuel", "FUEL STOP"),
    (6, "Wholesale", "groß"),
    (6, "Shopping", "%"),
    (6, "Shopping", ".*"),
    (6, "Shopping", "_"),
    (7, "It's due", "'S \\"),
    (0, "Travel", ""),
    (0, "Travel", None),
    (9, "Transfer", "UPI-"),
]


def tables(seed):
    """Generate all input tables as lists of dictionaries, keyed by table name."""
    rng = random.Random(seed)
    lines = _generate_lines(rng)
    return {
        "statement_lines": lines,
        "statements": _generate_statements(rng),
        "statement_files": _generate_uploads(rng, lines),
        "bank_feed": _generate_feed(rng),
        "accounts": _generate_accounts(rng),
        "category_rules": _generate_shared_rules(rng),
        "account_rules": _generate_account_rules(rng),
        "category_labels": _generate_labels(rng, lines),
        "spend_reviews": _generate_reviews(rng, lines),
    }


def _generate_cells(rng):
    merchant = rng.choice(SHOPS)
    upi_address = f"{rng.choice([merchant[:2], merchant[-2:]]).replace('-', '')}@Bank"
    narration = rng.choices(
        [
            f"UPI-{merchant}-{upi_address}-B1-1-{rng.choice(REMARKS)}",
            f"POS 123456XXXXXX7890 {merchant} {rng.choice(['MUMBAI', 'NEW DELHI', 'PUNE'])}\t",
            rng.choice(OTHER_NARRATIONS),
        ],
        [6, 1, 3],
    )[0]
    day_offset = rng.choice([rng.randrange(12), 30 * rng.randrange(-14, 8)])
    day = date(2025, 2, 24) + timedelta(day_offset)
    date_text = rng.choice([f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"])
    amount = rng.choice(EDGE_CASE_AMOUNTS if rng.random() < 0.1 else TYPICAL_AMOUNTS)
    debit_credit = [amount, rng.choice([None, None, "", "0.00"] * 5 + ["10"])]
    if rng.random() < 0.3:
        debit_credit.reverse()
    values = [
        rng.choice(BAD_DATES) if rng.random() < 0.08 else date_text,
        narration,
        rng.choice(REF_NOS),
        rng.choice([date_text, "01/03/2025", "junk"]),
        *debit_credit,
        rng.choice(["100", "90", "110", "-5", "0", "?", None]),
    ]
    return dict(zip(RAW_COLUMNS, values))


def _generate_lines(rng):
    lines = []
    line_ids = iter(rng.sample(range(-100, 10_000), 2400))
    for statement_id in range(40):
        account_id = rng.choice(ACCOUNTS)
        landed_at = datetime(2025, 7, 1, tzinfo=UTC) + timedelta(
            microseconds=rng.randint(-2, 2)
        )
        prior_lines = [row for row in lines if row["account_id"] == account_id]
        for line_no in range(1, rng.choice([2, 3, 60, 60])):
            record = (
                rng.choice(prior_lines)
                if prior_lines and rng.random() < 0.2
                else _generate_cells(rng)
            )
            lines.append(
                {
                    **record,
                    "line_id": next(line_ids),
                    "account_id": account_id,
                    "statement_id": statement_id,
                    "line_no": line_no * 3000,
                    "landed_at": landed_at,
                }
            )
    for line_no, day_offset in enumerate(
        [0, 25, 60, 60, 96, 126, 157, 181, 211, 241], 1
    ):
        day = date(2025, 4, 10) + timedelta(day_offset)
        recurring_payment = cells(-500 - line_no, f"{day:%d/%m/%Y}", "ACH D-GYM-DUES")
        lines.append(
            line(
                next(line_ids),
                account_id=14,
                statement_id=40,
                line_no=line_no,
                **recurring_payment,
            )
        )
    rng.shuffle(lines)
    return lines


def _generate_statements(rng):
    def random_date_or_none():
        return (
            date(2025, 1, 1) + timedelta(rng.randrange(60))
            if rng.random() < 0.9
            else None
        )

    statements = []
    for statement_id in range(3, 60):
        start = random_date_or_none()
        statements.append(
            {
                "statement_id": statement_id,
                "account_id": rng.choice(ACCOUNTS),
                "period_start": start,
                "period_end": (
                    start + timedelta(rng.randint(-1, 9))
                    if start
                    else random_date_or_none()
                ),
                "opening_balance": rng.choice([None, Decimal(100), Decimal(110)]),
            }
        )
    return statements


def _generate_uploads(rng, lines):
    edge_case_texts = [
        None,
        "",
        "\ufeff",
        " \n",
        HEADER,
        HEADER.replace(",", ";"),
        f"Statement\n{HEADER}\n",
    ]
    uploads = [
        make_upload(file_id, text) for file_id, text in enumerate(edge_case_texts)
    ]
    for file_id in range(len(edge_case_texts), 25):
        account_id = rng.choice(ACCOUNTS)
        existing = [row for row in lines if row["account_id"] == account_id][:8]
        columns = rng.sample(
            [*zip(HEADER.split(","), RAW_COLUMNS), ("Branch", "ref_no")], 8
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(name for name, _ in columns)
        for record in [
            *existing,
            *existing[:2],
            *(_generate_cells(rng) for _ in range(rng.randrange(50))),
        ]:
            writer.writerow(record.get(field) for _, field in columns)
        uploaded_at = NOON + timedelta(hours=rng.randrange(3))
        uploads.append(
            make_upload(
                file_id,
                buffer.getvalue(),
                account_id=account_id,
                uploaded_at=uploaded_at,
            )
        )
    return uploads


def _generate_feed(rng):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    messages = []
    for message_id in rng.sample(range(5000), 900):
        sent_at = (
            NOON
            + rng.randrange(5) * 2 * day
            + timedelta(minutes=30 * rng.randrange(21, 28))
        )
        sent_at += rng.choice([0, 0, 0, 1]) * microsecond
        change_type = rng.choices(["post", "amend", "void"], [8, 2, 1])[0]
        messages += rng.choice([1, 1, 1, 2, 3]) * [
            {
                "message_id": message_id,
                "entry_id": rng.randrange(-250, 250) << 15,
                "account_id": rng.choice(ACCOUNTS),
                "change_type": change_type,
                "sent_at": sent_at,
                "received_at": sent_at
                + rng.choice(
                    [
                        -microsecond,
                        microsecond,
                        microsecond,
                        microsecond,
                        day,
                        day + microsecond,
                        6 * day,
                    ]
                ),
                **({} if change_type == "void" else _generate_cells(rng)),
            }
        ]
    rng.shuffle(messages)
    return messages


def _generate_accounts(rng):
    cities = [None, " ", "Pune", "PUNE\xa0", "Gießen", "all"]
    return [
        {
            "account_id": account_id,
            "holder_id": holder_id,
            "account_type": rng.choice([None, "savings"]),
            "city": rng.choice(cities),
        }
        for account_id, holder_id in {
            7: 1,
            -3: 1,
            0: 2,
            11: None,
            12: None,
            13: 1,
            99: 3,
        }.items()
    ]


def _generate_shared_rules(rng):
    rule_sets = {"live": KEYWORDS, "draft": rng.sample(KEYWORDS, 12)}
    rule_sets["extended"] = KEYWORDS + [
        (8, "Shopping", f"SHOP {i}") for i in range(300)
    ]
    rules = [
        (rule_set, *rule)
        for rule_set, keyword_rules in rule_sets.items()
        for rule in keyword_rules
    ]
    rng.shuffle(rules)
    columns = ("rule_id", "rule_set", "priority", "category", "keyword")
    return [
        dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules, -5)
    ]


def _generate_account_rules(rng):
    return [
        {
            "account_rule_id": rule_id,
            "account_id": rng.choice(ACCOUNTS[:6]),
            "priority": rng.randrange(2),
            "category": f"Own {rule_id}",
            "keyword": rng.choice(["cafe", "Fuel", "bill", "GROSS", "", None]),
        }
        for rule_id in range(20)
    ]


def _generate_labels(rng, lines):
    line_ids = [row["line_id"] for row in lines[:200]] + [-999]
    return [
        {
            "line_id": rng.choice(line_ids),
            "category": rng.choice(["Fuel", "Rent", "rent", "Dining Out", "", None]),
            "labeled_at": NOON + timedelta(seconds=rng.randrange(2)),
        }
        for _ in range(400)
    ]


def _generate_reviews(rng, lines):
    return [
        {
            "line_id": label["line_id"],
            "verdict": rng.choice(["expected", "unusual", "unsure", None]),
            "reviewed_at": label["labeled_at"],
        }
        for label in _generate_labels(rng, lines)
    ]
