"""Models used by jobs: sentence encoders, vocabularies, text generators and linear classifiers."""
