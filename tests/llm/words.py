"""Made-up prose for tests."""

import random


def prose(seed: int, words: int) -> str:
    generator = random.Random(seed)
    return " ".join("".join(generator.choices("abcdeilmnorstu", k=generator.randint(2, 9))) for _ in range(words))
