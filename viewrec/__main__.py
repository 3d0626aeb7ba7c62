from viewrec.cli import main

main()
