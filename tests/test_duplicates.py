from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random

from stayledger.plans.guests import (
    guest_contact_groups,
    merge_duplicate_guests,
    similar_guests,
)
from stayledger.sources.snapshots import open_tables
from tests.support.folders import assert_same_rows, collect_as_dict, read_folder


def brute_force_groups(guests):
    contacts = {
        guest["guest_id"]: {guest["phone"], guest["email"].strip(" ").lower()} - {""}
        for guest in guests
    }
    ids_by_contact = defaultdict(list)
    for guest_id, guest_contacts in contacts.items():
        for contact in guest_contacts:
            ids_by_contact[contact].append(guest_id)
    rows, visited = [], set()
    for root_id in sorted(contacts):
        group, frontier = set(), [] if root_id in visited else [root_id]
        while frontier:
            guest_id = frontier.pop()
            group.add(guest_id)
            frontier += [
                neighbor
                for contact in contacts[guest_id]
                for neighbor in ids_by_contact.pop(contact, [])
            ]
        visited |= group
        rows += [
            {"guest_id": guest_id, "group_id": root_id, "group_size": len(group)}
            for guest_id in group
        ]
    return rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def brute_force_pairs(guests):
    guests_by_birth_date = defaultdict(list)
    for guest in guests:
        if guest["birth_date"]:
            name = " ".join(
                guest[part].strip(" ").lower() for part in ("first_name", "last_name")
            )
            guests_by_birth_date[guest["birth_date"]].append(
                (guest["guest_id"], name, guest["phone"])
            )
    return [
        {
            "guest_id": guest_id,
            "other_guest_id": other_id,
            "distance": distance,
            "same_phone": phone == other_phone,
        }
        for candidates in guests_by_birth_date.values()
        for (guest_id, name, phone), (
            other_id,
            other_name,
            other_phone,
        ) in combinations(sorted(candidates), 2)
        if (distance := edit_distance(name, other_name)) <= 1
    ]


def test_contact_groups_match_graph_search(spark, any_dir):
    assert_same_rows(
        guest_contact_groups(spark, any_dir),
        brute_force_groups(read_folder(any_dir)["guests"]),
    )


def test_contact_groups_handle_long_chain_and_widely_shared_email(spark, folder):
    # Synthetic contact data.
    chain = [
        {"phone": i // 2, "email": f"{(i + 1) // 2}@x.example"} for i in range(3000)
    ]
    shared_email = [
        {"phone": 10_000 + i, "email": " Tours@x.example"} for i in range(2000)
    ]
    isolated = [{"phone": 20_000 + i, "email": " "} for i in range(10)]
    ids = Random(0).sample(range(1, 10**6), len(chain + shared_email + isolated))
    guests = [
        guest | {"guest_id": guest_id}
        for guest, guest_id in zip(chain + shared_email + isolated, ids, strict=True)
    ]
    expected = brute_force_groups(guests)
    assert {row["group_size"] for row in expected} == {3000, 2000, 1}
    assert_same_rows(guest_contact_groups(spark, folder(guests=guests)), expected)


def test_similar_guests_match_brute_force(spark, any_dir):
    assert_same_rows(
        similar_guests(spark, any_dir),
        brute_force_pairs(read_folder(any_dir)["guests"]),
    )


def test_similar_guests_return_each_pair_once_for_skewed_names(spark, folder):
    names = ["Al"] * 300 + ["Ali"] * 270 + ["La", "Bali"]
    guests = [
        {
            "guest_id": i,
            "first_name": name,
            "last_name": "",
            "phone": i % 3,
            "birth_date": date(1900, 1, 1),
        }
        for i, name in enumerate(Random(0).sample(names, len(names)))
    ]
    assert_same_rows(
        similar_guests(spark, folder(guests=guests)), brute_force_pairs(guests)
    )


def assert_merge_matches_reference(spark, source, out):
    data = read_folder(source)
    emails = {
        guest["guest_id"]: guest["email"].strip(" ").lower() for guest in data["guests"]
    }
    canonical_ids = {guest_id: guest_id for guest_id in emails}
    for pair in brute_force_pairs(data["guests"]):
        left_id = pair["guest_id"]
        right_id = pair["other_guest_id"]
        if pair["same_phone"] or emails[left_id] == emails[right_id] != "":
            low, high = sorted((canonical_ids[left_id], canonical_ids[right_id]))
            canonical_ids = {
                guest_id: low if label == high else label
                for guest_id, label in canonical_ids.items()
            }
    remapped = [
        row | {"guest_id": canonical_ids.get(row["guest_id"], row["guest_id"])}
        for row in data["bookings"]
    ]
    before, after = (
        Counter(row["guest_id"] for row in bookings)
        for bookings in (data["bookings"], remapped)
    )

    result = merge_duplicate_guests(spark, source, out)
    assert collect_as_dict(result, *result.columns) == {
        key: (canonical_ids[key], before[key], after[key]) for key in canonical_ids
    }
    written = open_tables(spark, out)
    assert_same_rows(
        written.guests,
        [
            row
            for row in data["guests"]
            if canonical_ids[row["guest_id"]] == row["guest_id"]
        ],
    )
    assert_same_rows(written.bookings, remapped)
    assert collect_as_dict(written.merged_guests, "guest_id", "kept_id") == {
        key: canonical_ids[key] for key in canonical_ids if canonical_ids[key] != key
    }
    assert written.last_id("guests") == max(canonical_ids, default=0)
    return canonical_ids


def test_merge_matches_brute_force(spark, any_dir, out):
    assert_merge_matches_reference(spark, any_dir, out)


def test_merge_requires_name_birth_date_and_contact_match_and_is_transitive(
    spark, folder, out
):
    # Synthetic guest data.
    birth_date = date(1990, 1, 31)
    profiles = [
        ("Ann", 1, "", birth_date),
        ("Anna ", 1, "a@x.example", birth_date),
        ("anne", 2, " A@x.example", birth_date),
        ("Nan", 1, "", birth_date),
        ("Ann", 3, "", birth_date),
        ("Ann", 1, "", None),
        ("Ann", 1, "", None),
        ("Ann", 1, "", date(1990, 1, 30)),
        ("Janne", 2, "", birth_date),
    ]
    guests = [
        {
            "guest_id": n,
            "first_name": name,
            "last_name": "Lee",
            "phone": phone,
            "email": email,
            "birth_date": dob,
        }
        for n, (name, phone, email, dob) in enumerate(profiles, 1)
    ]
    bookings = [
        {"booking_id": n, "guest_id": guest_id}
        for n, guest_id in enumerate([1, 3, 9, 9, None, 77])
    ]
    canonical_ids = assert_merge_matches_reference(
        spark, folder(guests=guests, bookings=bookings), out
    )
    assert list(canonical_ids.values()) == [1, 1, 1, 4, 5, 6, 7, 8, 1]
    assert merge_duplicate_guests(spark, out).where("guest_id != kept_id").isEmpty()
