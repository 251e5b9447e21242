"""Small synthetic tables with many nulls, ties, duplicates and malformed strings, skewed to one export and one ticket."""

import random
from datetime import datetime, timedelta

IDS = [
    None,
    "",
    " ",
    "0",
    "000",
    "7.0",
    " 7",
    "REQ-07",
    "req-07",
    "0" + "9" * 25,
    "ñ",
    "🔥",
    "ｍ",
]
IDS += map(str, range(10, 150))
DESKS = [
    None,
    "",
    "Campo Nivel 2 Sur",
    "CAMPO\xa0nivel02  sur",
    "Nivel",
    "nivel " + "9" * 20,
    "Nível 3",
    "NIVEL\x1f1",
]
STATUSES = [
    None,
    "",
    " N/A ",
    "Abierto",
    "CERRADO",
    "en\tespera",
    "Otro",
    "cerrádo",
    "cerrádo",
    "cerado",
    "abierto​",
]
CATEGORY_PATHS = [
    None,
    "",
    ">",
    "TI",
    "TI>Redes",
    "TI > Redes >",
    "TI>Redes>Wi-Fi>Alta>>Más ",
    ">>>",
    "TI>\xa0Ñ>b>c",
]
DATES = [
    None,
    "",
    " ",
    "pendiente",
    "2025-02-30",
    "2025-03-09 02:30",
    "2025-3-9 2:30",
    "2025-03-10 02:30",
    "2025-03-11 02:31",
    "2025-03-09T02:30",
    "2025-03-09 02:30:00.5",
    "2025-03-09",
    "05/07/2025",
    "25/07/2025",
    "07/25/2025",
    "1677-01-01",
]
NUMBERS = [
    None,
    "",
    "45",
    " 045.0 ",
    "-1e2",
    "45.5",
    "1,200",
    "inf",
    "1e999",
    str(2**63 - 1),
    str(2**63),
]
BODIES = [
    None,
    "",
    " \n",
    "[REF:ab]",
    "x[ref:[ref:1]2] Error:\xa00042 pc-007",
    "error " + "9" * 20,
    'a;"b"\r\nNULL\\',
    "ñ€œł",
]


def make_edge_case_tables():
    rng = random.Random(9)
    pick = rng.choice
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, days % 2 * 500) + timedelta(days)
        for days in range(0, 200, 5)
    ]

    def pick_ticket_id():
        return pick(["7", "007", *rng.choices(IDS, k=4)])

    def pick_date():
        return pick([pick(DATES), pick(DATES[5:9])])

    ticket_rows = [
        {
            "export_id": pick([1, 1, -300, 2**40, *rng.choices(range(2, 20), k=2)]),
            "row_no": row_no,
            "exported_at": pick(timestamps),
            "id": pick_ticket_id(),
            "mesa_de_ayuda": pick([*DESKS, *DESKS[2:3] * 6]),
            "asunto": pick([None, " ", *["Sin red", "SIN  RÉD"] * 4]),
            "categoria": pick(CATEGORY_PATHS),
            **{name: pick(STATUSES) for name in ("prioridad", "origen", "estado")},
            **{
                name: pick_date()
                for name in (
                    "fecha_de_creacion",
                    "fecha_de_cierre",
                    "fecha_de_solucion",
                )
            },
        }
        for row_no in rng.sample(range(1, 2000), 700)
    ]
    ticket_rows += [row | {"row_no": row["row_no"] + 2000} for row in ticket_rows[:80]]
    notes = [
        {
            "note_id": note_id,
            "ticket_id": pick_ticket_id(),
            "posted_at": pick([None, *timestamps[:4]]),
            "author": pick([None, "", " a "]),
            "body": pick(
                [
                    *BODIES,
                    *(
                        f"DUPLICADO de #{pick_ticket_id()} y duplicado de #1"
                        for _ in range(5)
                    ),
                ]
            ),
        }
        for note_id in range(300)
    ]
    work_logs = [
        {
            "row_id": row_id,
            "log_id": pick([None, 1, rng.randrange(60)]),
            "ticket_id": pick_ticket_id(),
            "edited_at": pick([None, *timestamps[:4]]),
            "minutes_text": pick(NUMBERS),
            "amount_text": pick(NUMBERS[:-2]),
            "duration_text": pick(
                [None, "", "1D 2h 5 m", " 7M", "1.5h", "1m 1h", "1234567m"]
            ),
            "visit_text": pick(
                [
                    None,
                    "9/3/2025 2:30",
                    "31/04/2025 10:00",
                    "1/1/1600 1:00",
                    "1/1/2025 1:00 ",
                ]
            ),
            "warranty_text": pick(
                [None, "17-MAY-69", "29-feb-68", "29-Feb-69", "1-Ene-25"]
            ),
            "asset_no": pick(
                [
                    None,
                    float("nan"),
                    float("-inf"),
                    -0.0,
                    12345678.0,
                    0.0005,
                    123456789.25,
                ]
            ),
        }
        for row_id in rng.sample(range(1000), 300)
    ]
    file_names = [
        "a.csv",
        "b.CSV",
        "c.xls",
        ".csv",
        "d.txt",
        "archivo/deeper/e.csv",
        "ajustes.txt/f.xlsx",
    ]
    allowed_values = [
        ("estado", "cerrado"),
        ("estado", "cerrado"),
        ("estado", "Abierto"),
        ("origen", None),
        ("zona", "sur"),
    ]
    return {
        "ticket_rows": ticket_rows,
        "ticket_notes": notes + notes[:1] * 150 + notes[:30],
        "work_logs": work_logs,
        "ticket_exports": [
            {
                "export_id": export_id,
                "file_name": "same.csv",
                "site": pick([None, "Sur", "sur"]),
                "received_at": pick(timestamps),
            }
            for export_id in range(5, 25)
        ],
        "mail_bodies": [
            {"mail_id": mail_id, "ticket_id": pick([pick_ticket_id(), "0999"])}
            for mail_id in range(20)
        ],
        "source_files": [
            {
                "file_path": f"entrada/{name}",
                "modified_at": pick(timestamps[:2]),
                "file_bytes": pick([b"", b"x", b"x"]),
            }
            for name in file_names
        ],
        "allowed_lists": [
            {"field_name": name, "allowed_value": value}
            for name, value in allowed_values
        ],
    }
