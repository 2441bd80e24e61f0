"""Event type predicates. Matching is exact and case-sensitive: 'Bet' does not match 'bet'."""

IS_BET = "event_type = 'bet'"
IS_DEPOSIT = "event_type = 'deposit'"
IS_WITHDRAWAL = "event_type = 'withdrawal'"
IS_REGISTRATION = "event_type = 'register'"
IS_FLAG = "event_type = 'flagged_high_risk'"

IS_SPORTS_BET = f"({IS_BET} AND game_type = 'sports betting')"
IS_MONEY_EVENT = f"({IS_BET} OR {IS_DEPOSIT} OR {IS_WITHDRAWAL})"
IS_ACTIVITY = f"({IS_MONEY_EVENT} OR {IS_FLAG})"
IS_KNOWN_EVENT = f"({IS_ACTIVITY} OR {IS_REGISTRATION})"
