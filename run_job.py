"""Launcher for spark-submit: runs one job of the passoire package."""

from passoire.__main__ import main

if __name__ == "__main__":
    main()
