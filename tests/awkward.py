"""A small set of input tables that is dense in edge cases.

All data is synthetic, including the addresses, the error messages and the deliberately
malformed payloads.
"""

import random

from offerbook.queries.setting import REPORT_TIME, SYNC_TIME
from offerbook.schemas import RECORD_SCHEMA
from tests.support import DAY, HOUR, NEW_YEAR, make_address, call, encode, request

EDGE_CASE_ADDRESSES = [
    "",
    " 0xab ",
    '"0xquoted"',
    "0xtab\tbed",
    "0xline\nbreak",
    "0×ÄB",
    "back\\slash",
]
NODE_ADDRESSES = [
    make_address(f"{number:02x}c") for number in range(24)
] + EDGE_CASE_ADDRESSES
WIDE_STATUSES = [255, 256, 2**32 + 5, 2**53 + 1, 2**63 - 1]
ABORTED_ERROR = "('Connection aborted.', 'reset')"
ERROR_MESSAGES = [
    ABORTED_ERROR,
    ABORTED_ERROR,
    "connection aborted",
    "",
    "refusé\n" * 300,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)
    store = _generate_store(rng, ledger, first=20, until=REPORT_TIME)
    feed = _generate_feed(rng, ledger)
    return {
        "ledger_requests": [row for row in ledger if rng.random() > 0.02],
        "dp_requests": store,
        "mirror_requests": [
            _clip_row(row) for row in _generate_store(rng, ledger, 5, REPORT_TIME + DAY)
        ],
        "dp_unique_requests": _generate_old_nodes(store),
        "request_feed": feed,
        "request_payloads": _generate_payloads(rng, ledger),
        "fetch_calls": _generate_fetch_calls(rng, feed),
        "id_lookups": _generate_lookups(rng, len(ledger)),
        "chain_heads": _generate_chain_heads(rng),
    }


def _get_block_number(timestamp: int) -> int:
    return 500_000 + (timestamp - NEW_YEAR) // 7


def _generate_offer(rng) -> tuple:
    sizes = [rng.choice([0, 1, 2, 8, 255]) for _ in range(4)]
    return (*sizes, rng.choice([30, 255, 256, 65535]), rng.choice([0, 1, 1, 7, 255]))


def _generate_ledger(rng) -> list[dict]:
    """Generate ledger rows covering key skew and timestamp edge cases.

    Includes one hot node, a burst spanning midnight, a chain of node pairs that post the same
    offer at the same time, and tied and extreme timestamps.
    """
    offers = {node: _generate_offer(rng) for node in NODE_ADDRESSES}
    day_offsets = [*range(-30, 8), *range(11, 31), *[23, 24] * 5]
    second_offsets = [0, 1, 899, 900, 1800, 3601, 12 * HOUR, DAY - HOUR, DAY - 1]
    posts = []
    for _ in range(450):
        node = NODE_ADDRESSES[0] if rng.random() < 1 / 3 else rng.choice(NODE_ADDRESSES)
        if rng.random() < 0.2:
            offers[node] = _generate_offer(rng)
        created_at = (
            NEW_YEAR + rng.choice(day_offsets) * DAY + rng.choice(second_offsets)
        )
        posts.append((created_at, node, offers[node]))
    posts += [
        (NEW_YEAR - 750 + i // 2 * 100, NODE_ADDRESSES[1], _generate_offer(rng))
        for i in range(30)
    ]
    for node_index in range(2, 7):
        shared_offer = _generate_offer(rng)
        for created_at in [
            NEW_YEAR + node_index * DAY + offset
            for offset in range(2 if node_index == 5 else 3)
        ]:
            posts += [
                (created_at, NODE_ADDRESSES[node_index], shared_offer),
                (created_at, NODE_ADDRESSES[node_index + 1], shared_offer),
            ]
    posts.sort(key=lambda post: post[0] + rng.randrange(DAY))
    rows = [
        request(
            index,
            at=created_at,
            offer=offer,
            dproc=rng.choice([node, node[:2] + node[2:].upper()]),
            status=rng.choice([0, 0, 1, 2, 3, rng.choice(WIDE_STATUSES)]),
            block_number=_get_block_number(created_at),
        )
        for index, (created_at, node, offer) in enumerate(posts)
    ]
    for index, created_at in {
        10: 2**31 + 9,
        30: 0,
        31: 0,
        32: 0,
        40: 2**31 - 1,
        41: 2**31 + 1,
    }.items():
        rows[index]["createdAt"] = created_at
    return rows


def _generate_store(rng, ledger, first: int, until: int) -> list[dict]:
    rows = []
    for row in ledger[first:]:
        is_scenario_node = row["dproc"].lower() in NODE_ADDRESSES[1:8]
        in_long_gap = 64 <= row["dpRequestId"] + first < 213
        is_missing = in_long_gap or (rng.random() < 0.15 and not is_scenario_node)
        if is_missing or row["local_created_at"] > until:
            continue
        delay = rng.choice([-120, 0, DAY - 60, DAY - 59, 5 * DAY])
        corruptions = [{}] * 6 + [{"status": 0}] * 3 + [{"dproc": ""}, {"minPrice": 0}]
        corruption = {} if is_scenario_node else rng.choice(corruptions)
        rows.append(
            {**row, "local_created_at": row["local_created_at"] + delay, **corruption}
        )
    rng.shuffle(rows)
    return rows


def _clip_row(row: dict) -> dict:
    limits = {"duration": 255, "status": 255, "createdAt": 2**31 - 1}
    return {**row, **{name: min(row[name], limit) for name, limit in limits.items()}}


def _generate_old_nodes(store) -> list[dict]:
    retired_address = make_address("dead")
    addresses = [
        store[0]["dproc"],
        retired_address.upper(),
        retired_address,
        make_address("f"),
    ]
    return [
        request(
            900 - index, dproc=address, status=9, updated_at=NEW_YEAR, nodes_count=7
        )
        for index, address in enumerate(addresses)
    ]


def _generate_feed(rng, ledger) -> list[dict]:
    corruptions = [{name: None} for name in RECORD_SCHEMA.names] + [
        {"cpuRequest": -1},
        {"memoryRequest": 256},
        {"duration": 2**31 - 1},
        {"status": -1},
        {"createdAt": -1},
        {"createdAt": 2**32 + 7},
        {"createdAt": 2**63 - 1},
        {"dproc": make_address("e") + "\n"},
        {"dproc": make_address("e") * 60},
    ]
    rows = [request(-70), request(-70)]
    for row in rng.sample(ledger, 250):
        for _ in range(rng.choice([1, 1, 2, 5])):
            ingested_at = row["local_created_at"] + rng.choice(
                [0, 0, 1, HOUR, DAY, 9 * DAY]
            )
            corruption = rng.choice(corruptions) if rng.random() < 0.25 else {}
            overrides = {"status": rng.randrange(3), "local_created_at": ingested_at}
            rows.append({**row, **overrides, **corruption})
    return rows + rng.sample(rows, 30)


def _generate_payloads(rng, ledger) -> list[dict]:
    encodable_rows = [row for row in ledger if len(row["dproc"]) == 42]
    valid = encode(encodable_rows[0])
    invalid = [
        None,
        "",
        "0x",
        valid[:-1],
        valid + "0",
        valid + "\n",
        "0X" + valid[2:],
        " " + valid[:-1],
    ]
    invalid += [valid[:-1] + last_char for last_char in ("g", "\n", "１")]
    invalid += [
        valid[: 2 + 64 * word] + "1" + valid[3 + 64 * word :] for word in range(9)
    ]
    invalid += [
        encode({**encodable_rows[0], "status": 2**63}),
        encode({**encodable_rows[0], "minPrice": 256}),
    ]
    rows = [
        {"dpRequestId": 110 + index, "payload": payload}
        for index, payload in enumerate(invalid)
    ]
    for row in rng.choices(encodable_rows, k=300):
        payload = encode({**row, "status": rng.choice([row["status"], 1])})
        case_variant = rng.choice([payload, "0x" + payload[2:].upper()])
        rows.append({"dpRequestId": row["dpRequestId"], "payload": case_variant})
    return rows


def _generate_fetch_calls(rng, feed) -> list[dict]:
    short_runs = (
        [[None]] * 3
        + [[error] for error in ERROR_MESSAGES]
        + [[ABORTED_ERROR, None], ["", None]]
    )
    long_runs = [
        [ABORTED_ERROR] * count + suffix
        for count in (30, 31)
        for suffix in ([], [None], ["no"])
    ]
    rows = []
    for feed_row in rng.sample(
        [row for row in feed if row["dpRequestId"] is not None], 150
    ):
        for run_no in rng.sample(range(9), rng.choice([1, 2, 4])):
            called_at = feed_row["local_created_at"] - rng.choice([-1, 0, 30, 600, 601])
            for error in rng.choice(long_runs if rng.random() < 0.1 else short_runs):
                elapsed = rng.choice([None, 5, 900])
                rows.append(
                    call(
                        len(rows),
                        feed_row["dpRequestId"],
                        error,
                        run_no,
                        called_at,
                        elapsed,
                    )
                )
    return rows + rng.sample(rows, 60)


def _generate_lookups(rng, ledger_size: int) -> list[dict]:
    lookup_ids = [
        None,
        None,
        -1,
        0,
        *[50] * 40,
        *rng.sample(range(ledger_size + 9), 70),
    ]
    return [
        {"lookup_no": index, "wanted_id": lookup_id}
        for index, lookup_id in enumerate(lookup_ids)
    ]


def _generate_chain_heads(rng) -> list[dict]:
    rows = []
    for polled_at in range(NEW_YEAR - 32 * DAY, SYNC_TIME, 6 * HOUR):
        for _ in range(rng.choice([0, 1, 1, 2])):
            block_time = polled_at - rng.choice([0, 0, 1, 2 * DAY])
            block_number, block_time = rng.choice(
                [(_get_block_number(block_time), block_time)] * 8
                + [(0, 0), (None, None)]
            )
            rows.append(
                {
                    "poll_id": len(rows),
                    "polled_at": polled_at,
                    "block_number": block_number,
                    "block_time": block_time,
                }
            )
    return rows
