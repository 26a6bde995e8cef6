"""Pipeline stages: responses to bronze, bronze to silver, silver to gold, and table maintenance."""
