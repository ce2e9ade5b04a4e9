"""Race game jobs that determine winners and maintain per-game scores."""
