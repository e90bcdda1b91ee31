"""Synthetic source tables, sampled from small sets of edge-case values so that edge cases combine.

All names, companies and SQL texts are fictional, and malformed values are intentional.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from fleetloom.functions import rules
from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import LOCATIONS, SCHEMAS
from tests.support import write_tables

NAMES = [
    "V1",
    "V2",
    "V3",
    "v1",
    "ACJ7",
    "acj7",
    "",
    "Z123456",
    "my TEST",
    "Shell",
    None,
]
CONTACTS = [
    *[None] * 12,
    "",
    "Ana Rider",
    "x [B2B] y",
    "rider | US | Brindlevo",
    "[B2B]",
    "[B2B] | US",
    "[B2B] | US | ",
    "[B2B] | | x | y",
    "[B2B] | US | ÉCLAIR | depot",
    "[B2B] | UK | éclair",
    "[B2B] | US | Brindlevo ",
    "[b2b] | US | Brindlevo",
    rules.UNSERVICED_CUSTOMER,
    rules.UNSERVICED_CONTACT,
    *rules.MAINTENANCE_CONTACTS,
    *rules.OUTRIGHT_BUYERS * 2,
]
PLANS = [
    *rules.PRODUCTS,
    *[rules.SALE_PLAN] * 3,
    rules.UNPAID_BUFFER_PLAN,
    rules.DEFAULT_PLAN,
    "Plan 1-rent",
    "Plan 2-rto",
    "Plan 3-buy",
    "Plan 2-own",
    "1-rent then 3-buy",
    "Spare Buffer",
    "b2b|rent",
    "",
    None,
]
STATUSES = [
    *(status for statuses in rules.FLEET_GROUPS.values() for status in statuses),
    *["S10. Active"] * 12,
    *["S11. Maintenance"] * 25,
    "s10. active",
    "S10. Active ",
    "",
    None,
]
CELLS = [
    "US",
    "UK",
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#é",
    None,
]
PROJECTS = ["mart-prod", "mart-prod", "raw-lake"]
DATASETS = ["a", "b", "A", "été", "c_1"]
OBJECTS = ["v", "w", "x", "y", "V", "_z"]


def write_messy_tables(data_dir, seed):
    """Write all source tables and return the data directory path."""
    random = Random(seed)
    days = (date(2024, 1, 10) + timedelta(days=n) for n in range(190))
    return write_tables(
        data_dir,
        vehicle_daily_snapshot=_with_duplicates(random, _generate_snapshot(random)),
        vehicle_assignment_history=_with_duplicates(random, _generate_history(random)),
        calendar_days=[{"my_date": day} for day in days if day.weekday() != 6],
        locations=_with_duplicates(random, _generate_locations(random)),
        b2b_customers=_with_duplicates(random, _generate_customers(random)),
        sql_files=_generate_files(random),
        sql_file_changes=_with_duplicates(random, _generate_changes(random)),
        deployed_datasets=_generate_datasets(random),
        deployed_objects=_objects(random),
        access_entries=_with_duplicates(random, _generate_access_entries(random))
        + _generate_readers(random),
        location_versions=_generate_versions(random, _generate_locations, days=(1, 3)),
        b2b_customer_versions=_generate_versions(
            random, _generate_customers, days=(3,)
        ),
    )


def _generate_rows(random, count, key=None, **choices):
    """Generate rows by sampling each column from its choices, deduplicating on ``key`` if given."""
    rows = [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return (
        list({tuple(row[name] for name in key): row for row in rows}.values())
        if key
        else rows
    )


def _with_duplicates(random, rows):
    rows = rows + random.choices(rows, k=len(rows) // 6)
    random.shuffle(rows)
    return rows


def _generate_snapshot(random):
    date_ranges = (
        (date(2024, 3, 22), 16),
        (date(2024, 5, 25), 12),
        (date(2024, 6, 26), 5),
    )
    days = [
        start + timedelta(days=n)
        for start, length in date_ranges
        for n in range(length)
    ]
    sale_timestamps = [
        datetime(2023, month, day, 9)
        for month, day in [(6, 29), (6, 30), (12, 30), (12, 31)]
    ]
    vins = ["", None] * 60 + ["n1", "n2", " "]
    rows = _generate_rows(
        random,
        700,
        key=("vehicle_id", "snapshot_date", "delay"),
        vehicle_id=range(-1, 13),
        snapshot_date=days,
        delay=[1, 1, 1, 3, 4, 75],
        group_id=[1, 2, 3, 4, 5, 99, None],
        group_name=["depot", None],
        contact_id=[1, 2, 3, 4, None],
        contact_full_name=CONTACTS,
        historically_current=[True, True, True, False, None],
        type_name=PLANS,
        vehicle_status_name=STATUSES,
        make=[
            "Vantrel",
            "vantrel",
            "Haulvex",
            "Pedalon",
            "Pedalon ",
            "NIMBO",
            "",
            None,
        ],
        model=["One", "", None],
        vin=vins,
        supplier_serial_number=["", None] * 200 + ["n1"],
        iot_serial_number=["", None] * 200 + ["n2"],
        iot_device_type=["", " ", None],
        vehicle_assignment_id=[*range(60), None],
        vehicle_assignment_created_at=[*sale_timestamps, datetime(2024, 2, 29), None],
        archived_at=[None, None, None, datetime(2024, 4, 1)],
        assembly_date=[
            date(2022, 1, 5),
            date(2024, 4, 1),
            AS_OF,
            date(2024, 7, 1),
            None,
        ],
        write_off_date=[*[None] * 20, date(2024, 3, 1), date(2024, 4, 1)],
        write_off_type=["Theft", None],
    )
    for row in rows:
        load_date = row["snapshot_date"] + timedelta(days=row.pop("delay"))
        row["loaded_at"] = datetime.combine(load_date, time(0, 0, 0, load_date.day % 2))
        default_name = NAMES[row["vehicle_id"] % 7]
        row["vehicle_name"] = random.choice(
            [default_name, default_name, random.choice(NAMES)]
        )
        if row["vehicle_id"] > 7:
            row["vin"] = f"own{row['vehicle_id'] // 2}"
    return rows


def _generate_history(random):
    rows = _generate_rows(
        random,
        75,
        key=("assignment_id", "updated_at"),
        assignment_id=range(60),
        vehicle_id=range(15),
        contact_id=[*range(1, 5), *range(1, 25), 2**63 - 1, None, None],
        created_at=[
            datetime(2024, 1, 1, 12) + timedelta(days=n) for n in range(0, 200, 4)
        ],
        hours=[None, -50, -1, 0, 11, 12, 96, 96, 200, 400, 720, 744, 700_000],
        is_current=[*[False] * 8, True, None],
        updated_at=[datetime(2023, 12, 31), datetime(2024, 1, 1), datetime(2024, 7, 1)],
    )
    for row in rows:
        hours = row.pop("hours")
        row["ended_at"] = (
            None if hours is None else row["created_at"] + timedelta(hours=hours)
        )
    return rows


def _generate_locations(random):
    choices = dict.fromkeys(SCHEMAS[LOCATIONS].names, CELLS) | {
        "group_id": [1, 2, 3, 4, 5, 6, 7, 8, None],
        "group_ancestry": ["A", "A/B", "A/B/C", "A//C", "/A/", "Unknown", "", None],
        "site": [rules.INVESTIGATION_SITE, *CELLS[3:]],
        "is_launched": [True, False, None],
        "country_short": ["US", "US", "UK", "", None],
        "maintenance_type": ["Onsite", "Remote", "onsite", None],
    }
    return [*_generate_rows(random, 11, **choices), {}, {"site": ""}]


def _generate_customers(random):
    return _generate_rows(
        random,
        25,
        customer=[
            "Brindlevo",
            "BRINDLEVO",
            "Éclair",
            "Pommerick",
            "Havrenta ",
            "",
            None,
        ],
        country=["US", "US", "UK", "us", "Unknown", "", None],
        segment=["Enterprise", "Small", "", None],
    )


def _generate_sql_texts(random):
    templates = [
        "from {d}.{n} ",
        "FROM {d}.{n}\r\n",
        "Join\t`{p}.{d}.{n}` ",
        "from `{p}`.`{d}`.`{n}`\N{NBSP}",
        "from [{p}:{d}.{n}] ",
        "from {d}.{n}",
        "from {d}.{n}) ",
        "from {d}./**/{n} ",
        "/* from {d}.{n} \n*/ ",
        "-- from {d}.{n} /*\n",
        "/* unclosed ",
        "extract(day from t.at ) 🚲 ",
    ]

    def generate_fragment():
        names = {"p": PROJECTS, "d": DATASETS, "n": OBJECTS}
        return random.choice(templates).format(
            **{k: random.choice(v) for k, v in names.items()}
        )

    texts = [
        "".join(generate_fragment() for _ in range(random.randint(1, 6)))
        for _ in range(40)
    ]
    return ["", " \r\n\t", *texts]


def _generate_paths():
    subfolders = "", "", "s/", "t u/", ".é/%/"
    folders = [
        f"{dataset}/{subfolder}"
        for dataset in [*DATASETS[:4], "new"]
        for subfolder in subfolders
    ]
    edge_case_files = ["v.SQL", "v.sql.bak", ".sql", "a+b:c.sql.sql"]
    files = [f"{name}.sql" for name in OBJECTS * 2] + edge_case_files
    return [folder + file for folder in ["", *folders] for file in files]


def _generate_files(random):
    files = _generate_rows(
        random,
        45,
        key=["file_path"],
        file_path=_generate_paths(),
        file_text=_generate_sql_texts(random),
    )
    return [*files, {"file_path": "kept 2/.gitkeep", "file_text": ""}]


def _generate_changes(random):
    return _generate_rows(
        random,
        120,
        key=["change_id"],
        change_id=range(1000),
        push_id=[1],
        pushed_at=[datetime(2024, 6, day) for day in (1, 10, 20, 29)],
        file_path=_generate_paths()[::3],
        change_type=["add", "modify", "delete", "delete"],
        file_text=["select 1", "select 2", None],
    )


def _generate_datasets(random):
    rows = _generate_rows(
        random,
        16,
        key=("project", "dataset"),
        project=PROJECTS,
        dataset=[*DATASETS, "kept 2"],
        storage_location=["south-1"],
    )
    return [
        *rows,
        {"project": "mart-prod", "dataset": "gone", "storage_location": "west-2"},
    ]


def _objects(random):
    return _generate_rows(
        random,
        90,
        key=("project", "dataset", "object_name"),
        project=PROJECTS,
        dataset=DATASETS,
        object_name=OBJECTS,
        table_type=[*["VIEW"] * 6, "TABLE", "EXTERNAL"],
        view_query=[*_generate_sql_texts(random), None],
        modified_at=[datetime(2024, 1, 1)],
    )


def _generate_access_entries(random):
    views = _generate_rows(
        random, 60, project=[*PROJECTS, None], dataset=DATASETS, view_name=OBJECTS
    )
    return _generate_rows(
        random,
        200,
        project=PROJECTS,
        dataset=DATASETS,
        entity_type=["view", "view", "user"],
        view_ref=[*views, {}, None, None],
    )


def _generate_readers(random):
    entity_choices = {
        "entity_type": ["user", "group", "view"],
        "entity_name": ["ana", "Ana", "ops", None],
    }
    return _generate_rows(
        random, 20, project=PROJECTS, dataset=DATASETS, **entity_choices
    )


def _generate_versions(random, generate_sheet, days):
    return [
        row | {"saved_at": datetime(2024, 7, day, 9)}
        for day in days
        for row in generate_sheet(random)
    ]
