"""Customer registration, login, retention and purchase analytics."""
