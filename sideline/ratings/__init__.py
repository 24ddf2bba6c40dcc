"""Team strength ratings computed from past results: Elo, Glicko and opponent-adjusted margins."""
