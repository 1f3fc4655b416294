"""Seed files and seed loading."""

from __future__ import annotations

import json

from ledgerline.plans.seed import load_seed
from ledgerline.sources.seed import read_team_seed, read_user_seed


def test_seed_files_load_once(spark, work):
    teams_path, users_path = f"{work}/teams.json", f"{work}/users.json"
    with open(teams_path, "w", encoding="utf-8") as f:
        json.dump([{"id": 0, "name": "Planejamento Estratégico", "file_paths": "\\\\fs\\p"}, {"id": 1, "name": "Tesouraria"}], f)
    # made-up user for the test
    with open(users_path, "w", encoding="utf-8") as f:
        json.dump([{"id": "u1", "email": "u1@example.com", "name": "Ana", "team_id": 0, "role": ""}], f)
    teams, users = read_team_seed(spark, teams_path), read_user_seed(spark, users_path)
    assert teams.columns == ["id", "name"]
    assert [r.role for r in users.collect()] == ["user"]
    for _ in range(2):
        t, u, ledger = load_seed(spark, f"{work}/stores", teams, users)
    assert sorted(tuple(r)[:2] for r in t.read().collect()) == [(0, "Planejamento Estratégico"), (1, "Tesouraria")]
    assert [(r.id, r.role) for r in u.read().collect()] == [("u1", "user")]
    assert ledger.read().count() == 0
