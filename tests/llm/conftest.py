"""The session and scratch folder of the other tests serve these too."""
