from tickloom.cli import main
from tickloom.llm import jobs, queries

if __name__ == "__main__":
    main((jobs, queries))
