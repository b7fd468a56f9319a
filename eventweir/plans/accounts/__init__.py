"""Session and account reports. An account is identified by its exact email address."""
