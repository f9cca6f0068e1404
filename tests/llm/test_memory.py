from tidewater.llm.memory import WordMemory


def test_words_in_use_are_kept():
    memory, encoded = WordMemory(half=10), []
    for i in range(50):
        words = {"", "the", f"rare{i}", f"new{i}"}
        for word in memory.unknown(words):
            encoded.append(word)
            memory[word] = word.encode()
        assert all(memory[w] == w.encode() for w in words)
    assert encoded.count("the") == 1 and len(encoded) == 101 and len(memory) <= 14
