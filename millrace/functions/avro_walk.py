"""Sequential scanning of nested Avro values, for the few payloads in a batch where vectorized code would be slow."""

from millrace.functions.avro_schema import AvroType


class AvroScanner:
    """A cursor that validates and skips Avro values, raising ValueError on malformed data.

    An explicit stack means nesting depth is limited only by payload size. Fixed-width values, including zero-width
    ones, are skipped in bulk, and all other values consume at least one byte. Scan time is therefore bounded by the
    payload length, regardless of the declared item counts.
    """

    def __init__(self, data: memoryview, position: int):
        self.data, self.position = data, position

    def step_over(self, schema: AvroType, remaining_in_block: int = 0) -> None:
        """Skip a value, or the rest of an array or map with ``remaining_in_block`` items left in its current block."""
        stack = [(schema, remaining_in_block)]
        while stack:
            schema, remaining_in_block = stack.pop()
            if schema.width is not None:
                self._take(schema.width)
                continue
            match schema.kind:
                case "record":
                    stack += [
                        (field.type, 0)
                        for field in reversed(schema.fields_by_name.values())
                    ]
                case "string":
                    str(self._take(self._number()), "utf-8")
                case "bytes":
                    self._take(self._number())
                case "int" | "long":
                    self._number(32 if schema.kind == "int" else 64)
                case "union":
                    stack.append(
                        (schema.branches[self._choice(len(schema.branches))], 0)
                    )
                case "enum":
                    self._choice(len(schema.symbols))
                case "boolean":
                    if self._take(1)[0] > 1:
                        raise ValueError("a boolean is neither 0 nor 1")
                case _ if count := remaining_in_block or self._block_count(
                    schema.entry
                ):
                    if schema.entry.width is None:
                        stack += [(schema, count - 1), (schema.entry, 0)]
                    else:
                        self._take(count * schema.entry.width)
                        stack.append((schema, 0))

    def item_starts(self, item_type: AvroType, remaining_in_block: int) -> list[int]:
        """Skip the rest of an array or map and return each item's start offset. Items must not be zero-width."""
        start_offsets = []
        while count := remaining_in_block or self._block_count(item_type):
            for _ in range(count):
                start_offsets.append(self.position)
                self.step_over(item_type)
            remaining_in_block = 0
        return start_offsets

    def count_empty_items(self, item_type: AvroType, max_items: int) -> int:
        """Skip an array of zero-width items and return the item count."""
        total = 0
        while count := self._block_count(item_type):
            total += count
        if total > max_items:
            raise ValueError("a list is too long to be returned")
        return total

    def _take(self, size: int) -> memoryview:
        if not 0 <= size <= len(self.data) - self.position:
            raise ValueError("a length is negative or reaches beyond the body")
        self.position += size
        return self.data[self.position - size : self.position]

    def _number(self, max_bits: int = 64) -> int:
        zigzag = shift = 0
        for byte in self.data[self.position : self.position + 10]:
            self.position += 1
            zigzag |= (byte & 0x7F) << shift
            shift += 7
            if zigzag >> max_bits:
                break
            if byte < 0x80:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("a number is cut off or has too many bits")

    def _choice(self, num_options: int) -> int:
        if not 0 <= (index := self._number()) < num_options:
            raise ValueError("there is no such branch or symbol")
        return index

    def _block_count(self, item_type: AvroType) -> int:
        """Read a block header and return its item count. A negative count is followed by the block size in bytes."""
        count = self._number()
        if count == -(2**63) or (count < 0 and self._number() < 0):
            raise ValueError("a block has an impossible count or size")
        if abs(count) * item_type.least_bytes > len(self.data) - self.position:
            raise ValueError("a block has more items than the body has room for")
        return abs(count)
