"""DataFrame operators that know nothing about energy: keys, measures and rules are arguments."""
